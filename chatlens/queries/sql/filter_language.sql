WITH $corpus
SELECT source, conversation_id, model, turn FROM corpus WHERE language = 'English'
