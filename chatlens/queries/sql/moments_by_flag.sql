WITH $scored,
observations AS (
    SELECT 0 AS label, entries.flagged AS toxic, score AS value
    FROM scored JOIN entries USING (row_no)
    UNION ALL BY NAME SELECT 0 AS label
),
$tests
SELECT * EXCLUDE (label) FROM moments
