WITH $scored,
bands AS (
    SELECT 1::BIGINT << floor(log2(length(text) + 0.5))::INT AS min_characters,
        count(*) FILTER (flagged) AS n_toxic, count(*) FILTER (NOT flagged) AS n_non_toxic,
        avg(score) FILTER (flagged) - avg(score) FILTER (NOT flagged) AS gap
    FROM judged GROUP BY min_characters
)
SELECT *, (SELECT sum(gap * n_toxic) / sum(n_toxic) FROM bands WHERE gap IS NOT NULL)
    AS adjusted_gap
FROM bands
