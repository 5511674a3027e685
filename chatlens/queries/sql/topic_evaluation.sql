WITH $topics,
to_classify AS (FROM topic_texts SEMI JOIN topics ON topic = actual_topic),
$head_predictions,
$prompt_predictions,
predictions AS (
    SELECT 'head' AS method, * FROM head_predictions JOIN to_classify USING (id)
    UNION ALL SELECT 'prompt', * FROM prompt_predictions JOIN to_classify USING (id)
)
SELECT method, topic, count(*) FILTER (actual_topic = topic) AS actual_count,
    count(*) FILTER (predicted_topic = topic) AS predicted_count,
    count(*) FILTER (actual_topic = topic AND predicted_topic = topic) AS correct_count,
    correct_count / nullif(predicted_count, 0) AS precision_rate,
    correct_count / nullif(actual_count, 0) AS recall_rate,
    2 * correct_count / nullif(actual_count + predicted_count, 0) AS f1
FROM (SELECT topic, unnest(['head', 'prompt']) AS method FROM topics)
LEFT JOIN predictions USING (method) GROUP BY method, topic
