WITH $scored_messages,
pairs AS (
    SELECT category, score AS x, confidence[k] AS y
    FROM scored_messages JOIN categories ON confidence[k] IS NOT NULL WHERE score IS NOT NULL
),
ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY category ORDER BY x)
            + (count(*) OVER (PARTITION BY category, x) - 1) / 2 AS rank_x,
        rank() OVER (PARTITION BY category ORDER BY y)
            + (count(*) OVER (PARTITION BY category, y) - 1) / 2 AS rank_y
    FROM pairs
)
SELECT category, count(x) AS pair_count,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(rank_x, rank_y) END AS spearman
FROM categories LEFT JOIN ranked USING (category) GROUP BY category
