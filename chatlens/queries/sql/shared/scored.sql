$chats,
texts AS (SELECT text FROM chats WHERE language = 'English'),
$scores,
scored AS MATERIALIZED (
    SELECT *, sentiment_score::DOUBLE AS score
    FROM chats LEFT JOIN scores USING (text) WHERE language = 'English'
),
judged AS (SELECT * FROM scored WHERE flagged IS NOT NULL AND score IS NOT NULL)
