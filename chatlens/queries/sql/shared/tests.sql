-- Needs observations(label, toxic, value).
moments AS (
    SELECT label,
        count(value) FILTER (toxic) AS n_toxic, count(value) FILTER (NOT toxic) AS n_non_toxic,
        avg(value) FILTER (toxic) AS mean_toxic, avg(value) FILTER (NOT toxic) AS mean_non_toxic,
        var_samp(value) FILTER (toxic) AS variance_toxic,
        var_samp(value) FILTER (NOT toxic) AS variance_non_toxic
    FROM observations GROUP BY label
),
welch AS (
    SELECT *,
        CASE WHEN variance_toxic + variance_non_toxic > 1e-25 THEN variance_toxic
            / n_toxic END AS a,
        variance_non_toxic / n_non_toxic AS b,
        (mean_toxic - mean_non_toxic) / sqrt(a + b) AS t_value,
        pow(a + b, 2) / (a * a / (n_toxic - 1) + b * b / (n_non_toxic - 1)) AS dof
    FROM moments
),
tests AS (
    SELECT * EXCLUDE (a, b, tail),
        CASE WHEN tail < 1e-300 THEN 0 ELSE tail END AS p_value,
        sqrt(((n_toxic - 1) * n_toxic * a + (n_non_toxic - 1) * n_non_toxic * b)
            / (n_toxic + n_non_toxic - 2)) AS pooled_std,
        (mean_toxic - mean_non_toxic) / pooled_std AS cohen_d
    FROM (SELECT *, $both_tails AS tail FROM welch)
)
