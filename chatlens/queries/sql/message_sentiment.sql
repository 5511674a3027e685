WITH $scored_messages
SELECT conversation_id, message_index, role, content, sentiment_score FROM scored_messages
