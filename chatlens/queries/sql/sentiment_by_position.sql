WITH $scored_messages
SELECT conversation_flagged AS flagged, role, message_no, count(*) AS message_count,
    avg(score) AS avg_sentiment
FROM (
    SELECT *, row_number() OVER (PARTITION BY row_no, role ORDER BY message_index)::INT
        AS message_no
    FROM scored_messages WHERE role IN ('user', 'assistant'))
GROUP BY conversation_flagged, role, message_no
