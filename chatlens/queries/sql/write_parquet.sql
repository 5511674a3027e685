WITH $corpus
SELECT * EXCLUDE (user_hash, started_at, received_at) FROM corpus WHERE language = 'English'
