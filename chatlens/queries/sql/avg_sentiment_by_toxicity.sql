WITH $scored,
reported AS (FROM scored),
$report
SELECT avg_sentiment, category FROM report WHERE category LIKE '%Toxic Conversations'
