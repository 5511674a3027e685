WITH $scored_messages,
observations AS (
    SELECT role AS label, flagged AS toxic, score AS value
    FROM unnest(['user', 'assistant']) AS speakers(role) LEFT JOIN scored_messages USING (role)
),
$tests
SELECT * RENAME (label AS role) FROM tests
