WITH $scored,
residuals AS (
    SELECT user_hash, flagged, score,
        (score - avg(score) OVER side) / count(*) OVER side * if(flagged, 1, -1) AS pull
    FROM judged WHERE user_hash IS NOT NULL WINDOW side AS (PARTITION BY flagged)
),
users AS (SELECT sum(pull) AS u FROM residuals GROUP BY user_hash)
SELECT count(*) FILTER (flagged) AS n_toxic, count(*) FILTER (NOT flagged) AS n_non_toxic,
    count(DISTINCT user_hash) AS user_count,
    avg(score) FILTER (flagged) - avg(score) FILTER (NOT flagged) AS gap,
    CASE WHEN gap IS NOT NULL AND user_count > 1
        THEN sqrt((SELECT sum(u * u) FROM users) * user_count / (user_count - 1)) END
            AS clustered_se
FROM residuals
