WITH sums AS (
    SELECT id, k, sum(weight) AS logit
    FROM (SELECT id, lower(unnest(regexp_extract_all(text, '[A-Za-z0-9]+'))) AS token
    FROM topic_texts)
    JOIN (SELECT token, unnest(weights) AS weight, generate_subscripts(weights, 1) AS k
        FROM head_weights) USING (token)
    GROUP BY id, k
),
shares AS (
    SELECT id, k, odds / sum(odds) OVER (PARTITION BY id) AS probability
    FROM (
        SELECT id, k, exp(coalesce(logit, 0) - max(coalesce(logit, 0)) OVER (PARTITION BY id))
            AS odds
        FROM (SELECT id, unnest(range(1, 11)) AS k FROM topic_texts WHERE text IS NOT NULL)
        LEFT JOIN sums USING (id, k))
)
SELECT id, list(probability ORDER BY k) FILTER (k IS NOT NULL) AS probabilities
FROM topic_texts LEFT JOIN shares USING (id) GROUP BY id
