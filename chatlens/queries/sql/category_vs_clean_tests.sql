WITH $scored,
observations AS (
    SELECT category AS label, true AS toxic, score AS value
    FROM scored JOIN memberships USING (row_no)
    UNION ALL
    SELECT category, false, score
    FROM (SELECT row_no, score, unnest(range(1, 12)) AS k FROM scored WHERE NOT flagged)
    JOIN categories USING (k) ANTI JOIN memberships USING (row_no, category)
    UNION ALL SELECT category, NULL, NULL FROM categories
),
$tests,
stepped AS (
    SELECT *, p_value * (count(p_value) OVER () - rank() OVER (ORDER BY p_value) + 1) AS scaled
    FROM tests
)
SELECT label AS category, n_toxic AS n_category, n_non_toxic AS n_clean,
    mean_toxic - mean_non_toxic AS gap, p_value,
    CASE WHEN p_value IS NOT NULL THEN least(1, max(scaled) OVER (ORDER BY p_value)) END AS p_holm
FROM stepped
