WITH $scored_messages
SELECT conversation_id, message_index, content, sentiment_score FROM scored_messages
ORDER BY conversation_id, message_index, content LIMIT 100
