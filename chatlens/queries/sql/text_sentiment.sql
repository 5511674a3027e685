WITH texts AS (SELECT text FROM opinions),
$scores
SELECT id, sentiment_score FROM opinions LEFT JOIN scores USING (text)
