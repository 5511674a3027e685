WITH $corpus
SELECT conversation_id, model, conversation, turn, language, openai_moderation, redacted FROM corpus
