WITH $scored,
ranked AS (
    SELECT flagged, score, count(*) OVER (PARTITION BY score) AS ties,
        rank() OVER upward + (ties - 1) / 2 AS mean_rank,
        count(*) FILTER (flagged) OVER upward / nullif(count(*) FILTER (flagged) OVER (), 0)
            - count(*) FILTER (NOT flagged) OVER upward
                / nullif(count(*) FILTER (NOT flagged) OVER (), 0) AS distance
    FROM judged WINDOW upward AS (ORDER BY score)
)
SELECT count(*) FILTER (flagged) AS n_toxic, count(*) FILTER (NOT flagged) AS n_non_toxic,
    CASE WHEN n_non_toxic > 0
        THEN sum(mean_rank) FILTER (flagged) - n_toxic * (n_toxic + 1) / 2 END AS u_value,
    u_value / (n_toxic * n_non_toxic) AS superiority,
    CASE WHEN count(DISTINCT score) > 1 THEN (u_value - n_toxic * n_non_toxic / 2) / sqrt(
        n_toxic * n_non_toxic / 12
            * (count(*) + 1 - sum(ties * ties - 1) / (count(*) * (count(*) - 1)))
    ) END AS z_value,
    max(abs(distance)) AS ks_distance
FROM ranked
