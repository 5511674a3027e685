-- Needs compared, a subset of scored.
observations AS (
    SELECT 0 AS label, entries.flagged AS toxic, score AS value, entry_index
    FROM compared JOIN entries USING (row_no)
    UNION ALL BY NAME SELECT 0 AS label
),
$tests
SELECT
    (SELECT count(entry_index) FROM observations WHERE toxic) AS entries_toxic,
    (SELECT count(entry_index) FROM observations WHERE NOT toxic) AS entries_non_toxic,
    (SELECT count(entry_index) FROM observations WHERE toxic IS NULL) AS entries_unknown,
    * EXCLUDE (label)
FROM tests
