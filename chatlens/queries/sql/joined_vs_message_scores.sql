WITH $chats,
texts AS (
    SELECT text FROM chats WHERE language = 'English'
    UNION ALL SELECT content FROM messages WHERE language = 'English'
),
$scores,
per_row AS (
    SELECT row_no, count(*)::INT AS scored_messages, avg(sentiment_score::DOUBLE) AS message_mean
    FROM messages JOIN scores ON text = content WHERE language = 'English' GROUP BY row_no
)
SELECT scored_messages, count(*) AS conversation_count, avg(sentiment_score::DOUBLE) AS avg_joined,
    avg(message_mean) AS avg_message_mean,
    avg(abs(sentiment_score::DOUBLE - message_mean)) AS avg_abs_difference
FROM per_row JOIN chats USING (row_no) JOIN scores USING (text)
GROUP BY scored_messages
