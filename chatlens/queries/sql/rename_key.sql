SELECT conversation_hash AS conversation_id, model, language, turn FROM chats_a
