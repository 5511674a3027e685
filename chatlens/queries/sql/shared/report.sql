-- Needs reported, a subset of scored.
report AS (
    SELECT category, count(score) AS scored_count, avg(score) AS avg_sentiment
    FROM categories LEFT JOIN memberships USING (category) LEFT JOIN reported USING (row_no)
    GROUP BY category
    UNION ALL SELECT 'All Conversations', count(score), avg(score) FROM reported
    UNION ALL SELECT 'Toxic Conversations', count(score), avg(score) FROM reported WHERE flagged
    UNION ALL
    SELECT 'Non-Toxic Conversations', count(score), avg(score) FROM reported WHERE NOT flagged
)
