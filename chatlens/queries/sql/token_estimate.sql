WITH $chats
SELECT coalesce(sum(length(text)), 0)::BIGINT AS total_characters,
    total_characters / 4 AS estimated_tokens
FROM chats
