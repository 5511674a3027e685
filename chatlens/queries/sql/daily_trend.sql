WITH $scored,
dated AS (
    SELECT started_at::DATE AS day, (flagged IS TRUE)::INT AS toxic, score
    FROM scored WHERE started_at IS NOT NULL
)
SELECT chat_date, count(*) FILTER (day = chat_date) AS conversation_count,
    avg(toxic) FILTER (day = chat_date) AS toxic_share,
    avg(score) FILTER (day = chat_date) AS avg_sentiment,
    avg(toxic) AS toxic_share_7d, avg(score) AS avg_sentiment_7d
FROM (SELECT DISTINCT day AS chat_date FROM dated)
JOIN dated ON day BETWEEN chat_date - 6 AND chat_date
GROUP BY chat_date
