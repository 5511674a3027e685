WITH $scored,
observations AS (
    SELECT DISTINCT 0 AS label, flagged AS toxic, score AS value, text FROM judged
    UNION ALL BY NAME SELECT 0 AS label
),
$tests
SELECT * EXCLUDE (label) FROM tests
