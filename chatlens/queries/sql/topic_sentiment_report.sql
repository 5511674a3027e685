WITH $scored,
$topics,
to_classify AS (SELECT row_no AS id, * FROM scored WHERE score IS NOT NULL),
$head_predictions
SELECT topic, count(score) AS conversation_count, count(*) FILTER (flagged) AS toxic_count,
    avg(score) AS avg_sentiment, avg(score) FILTER (flagged) AS mean_toxic,
    avg(score) FILTER (NOT flagged) AS mean_non_toxic
FROM topics LEFT JOIN head_predictions ON predicted_topic = topic LEFT JOIN to_classify USING (id)
GROUP BY topic
