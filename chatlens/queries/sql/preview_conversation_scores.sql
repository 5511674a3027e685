WITH $scored
SELECT conversation_id, list_transform(conversation, lambda m: m.content) AS content,
    sentiment_score
FROM scored
ORDER BY conversation_id,
    list_transform(conversation, lambda m: (m.content IS NOT NULL, m.content)) NULLS FIRST
LIMIT 100
