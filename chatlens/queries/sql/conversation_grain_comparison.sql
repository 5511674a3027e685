WITH $scored,
observations AS (
    SELECT unnest([source, 'all']) AS label, flagged AS toxic, score AS value FROM judged
    UNION ALL BY NAME SELECT unnest(['a', 'b', 'all']) AS label
),
$tests
SELECT * RENAME (label AS source) FROM tests
