WITH $scored,
observations AS (
    SELECT category AS label, entries.flagged AS toxic, score AS value
    FROM scored JOIN memberships USING (row_no) JOIN entries USING (row_no)
    UNION ALL BY NAME SELECT category AS label FROM categories
),
$tests
SELECT * RENAME (label AS category) FROM tests
