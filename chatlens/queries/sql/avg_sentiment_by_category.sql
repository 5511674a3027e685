WITH $scored,
reported AS (FROM scored),
$report
SELECT avg_sentiment, category FROM report SEMI JOIN categories USING (category)
