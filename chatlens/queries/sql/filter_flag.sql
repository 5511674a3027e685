WITH $chats
SELECT source, conversation_id, model, language FROM chats WHERE flagged
