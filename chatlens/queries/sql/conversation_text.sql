WITH $chats
SELECT conversation_id, text AS full_conversation_text FROM chats
