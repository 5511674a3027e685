WITH $chats,
users AS (
    SELECT user_hash, count(*) AS conversation_count, count(*) FILTER (flagged) AS toxic_count,
        count(DISTINCT started_at::DATE) AS active_days
    FROM chats WHERE user_hash IS NOT NULL GROUP BY user_hash
)
SELECT *, row_number() OVER w AS place,
    sum(toxic_count) OVER w / nullif(sum(toxic_count) OVER (), 0) AS cumulative_share
FROM users WINDOW w AS (ORDER BY toxic_count DESC, user_hash)
