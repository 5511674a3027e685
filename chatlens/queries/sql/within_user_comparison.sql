WITH $scored,
users AS (
    SELECT avg(score) FILTER (flagged) - avg(score) FILTER (NOT flagged) AS gap
    FROM judged WHERE user_hash IS NOT NULL GROUP BY user_hash
),
paired AS (
    SELECT count(gap) AS user_count, avg(gap) AS mean_gap, greatest(user_count - 1, 1) AS dof,
        mean_gap / nullif(stddev_samp(gap), 0) * sqrt(user_count) AS t_value
    FROM users
)
SELECT user_count, mean_gap, t_value, CASE WHEN tail < 1e-300 THEN 0 ELSE tail END AS p_value
FROM (SELECT *, $both_tails AS tail FROM paired)
