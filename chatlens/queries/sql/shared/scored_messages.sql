$chats,
texts AS (SELECT content AS text FROM messages WHERE language = 'English'),
$scores,
scored_messages AS MATERIALIZED (
    SELECT messages.*, sentiment_score, sentiment_score::DOUBLE AS score
    FROM messages LEFT JOIN scores ON text = content WHERE language = 'English'
)
