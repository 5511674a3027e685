WITH $scored
SELECT conversation_id, model, turn, text AS full_conversation_text, sentiment_score FROM scored
