WITH texts AS (FROM documents JOIN labels USING (doc_id) WHERE toxic IN (0, 1)),
$scores,
observations AS (
    SELECT lang AS label, toxic = 1 AS toxic, sentiment_score::DOUBLE AS value
    FROM texts LEFT JOIN scores USING (text)
),
$tests
SELECT * RENAME (label AS lang) FROM tests
