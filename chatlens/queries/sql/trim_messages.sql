SELECT conversation_hash, $canonical_messages AS conversation FROM chats_a
