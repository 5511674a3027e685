-- Needs topics and to_classify(id, text).
head_sums AS (
    SELECT id, k, sum(weight) AS logit
    FROM (SELECT id, lower(unnest(regexp_extract_all(text, '[A-Za-z0-9]+')[:512])) AS token
        FROM to_classify)
    JOIN (SELECT token, unnest(weights) AS weight, generate_subscripts(weights, 1) AS k
        FROM head_weights) USING (token)
    GROUP BY id, k
),
head_predictions AS (
    SELECT id, first(topic ORDER BY shortfall, k) AS predicted_topic,
        1 / sum(exp(-shortfall)) AS probability
    FROM (
        SELECT id, k, topic,
            max(coalesce(logit, 0)) OVER (PARTITION BY id) - coalesce(logit, 0) AS shortfall
        FROM (SELECT id, unnest(range(1, 11)) AS k FROM to_classify WHERE text IS NOT NULL)
        JOIN topics USING (k) LEFT JOIN head_sums USING (id, k))
    GROUP BY id
)
