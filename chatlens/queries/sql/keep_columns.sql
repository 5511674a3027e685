SELECT conversation_hash, model, language, turn, redacted FROM chats_a
