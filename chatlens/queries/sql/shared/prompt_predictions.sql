-- Needs topics and to_classify(id, text).
prompt_tokens AS (
    SELECT id, k, topic, lower(topic) AS cue, lower(unnest(
        regexp_extract_all(text, '[A-Za-z0-9]+')[:507] || ['This', 'text', 'is', 'about', topic]
    )) AS token
    FROM (SELECT id, text, unnest(range(1, 7)) AS k FROM to_classify WHERE text IS NOT NULL)
    JOIN topics USING (k)
),
prompt_predictions AS (
    SELECT id, first(topic ORDER BY margin DESC, k) AS predicted_topic,
        1 / (1 + exp(-max(margin))) AS probability
    FROM (
        SELECT id, k, topic, coalesce(sum(weight_1) - sum(weight_0), 0) AS margin
        FROM prompt_tokens LEFT JOIN prompt_weights USING (token, cue) GROUP BY ALL)
    GROUP BY id
)
