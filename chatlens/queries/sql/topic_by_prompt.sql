WITH $topics,
to_classify AS (FROM topic_texts),
$prompt_predictions
SELECT id, actual_topic, predicted_topic, probability
FROM topic_texts LEFT JOIN prompt_predictions USING (id)
