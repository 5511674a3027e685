WITH $chats
SELECT conversation_id, message_index, content, role FROM messages
