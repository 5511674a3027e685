WITH $chats,
sized AS (
    SELECT language, length(text) / 4 AS tokens,
        100 * count(*) OVER (PARTITION BY language ORDER BY length(text))
            >= 95 * count(*) OVER (PARTITION BY language) AS reached
    FROM chats
)
SELECT language, count(*) AS conversation_count, sum(tokens) AS estimated_tokens,
    min(tokens) FILTER (reached) AS p95_tokens, count(*) FILTER (tokens > 512) AS over_limit,
    sum(greatest(tokens - 512, 0)) AS tokens_cut
FROM sized GROUP BY language
