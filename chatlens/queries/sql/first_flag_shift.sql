WITH $scored_messages,
firsts AS (
    SELECT row_no, conversation_id, min(entry_index) AS first_flag
    FROM chats JOIN entries USING (row_no) WHERE language = 'English' AND entries.flagged
    GROUP BY ALL
)
SELECT conversation_id, first_flag, max(role) FILTER (message_index = first_flag) AS role,
    avg(score) FILTER (message_index < first_flag) AS mean_before,
    max(sentiment_score) FILTER (message_index = first_flag) AS score_at,
    avg(score) FILTER (message_index > first_flag) AS mean_after
FROM firsts LEFT JOIN scored_messages USING (row_no, conversation_id)
GROUP BY row_no, conversation_id, first_flag
