WITH $topics,
to_classify AS (FROM topic_texts),
$head_predictions
SELECT id, actual_topic, predicted_topic, probability
FROM topic_texts LEFT JOIN head_predictions USING (id)
