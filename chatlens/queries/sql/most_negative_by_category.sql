WITH $scored
SELECT category,
    row_number() OVER (PARTITION BY category ORDER BY min(score), conversation_id)::INT AS place,
    conversation_id, min(sentiment_score) AS sentiment_score
FROM scored JOIN memberships USING (row_no) WHERE score IS NOT NULL
GROUP BY category, conversation_id QUALIFY place <= 20
