WITH $chats,
usable AS (
    SELECT category, has[k] AS flag, confidence[k] AS score
    FROM entries JOIN categories ON has[k] IS NOT NULL AND confidence[k] IS NOT NULL
)
SELECT category, threshold_pct,
    count(*) FILTER (score >= threshold_pct / 100) AS marked_count,
    count(*) FILTER (score >= threshold_pct / 100 AND flag) AS true_positives,
    true_positives / nullif(marked_count, 0) AS precision_rate,
    true_positives / nullif(count(*) FILTER (flag), 0) AS recall_rate
FROM (SELECT category, unnest(range(5, 100, 5))::INT AS threshold_pct FROM categories)
LEFT JOIN usable USING (category)
GROUP BY category, threshold_pct
