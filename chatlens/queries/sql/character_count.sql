WITH $chats
SELECT conversation_id, length(text)::INT AS character_count, length(text) / 4 AS estimated_tokens
FROM chats
