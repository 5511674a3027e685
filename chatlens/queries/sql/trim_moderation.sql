SELECT conversation_hash, $canonical_entries AS openai_moderation FROM chats_a
