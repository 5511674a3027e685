WITH $chats,
$topics,
windows AS MATERIALIZED (
    SELECT row_number() OVER () AS id, row_no, conversation_id, first_token,
        words[first_token + 1 : first_token + 512] AS words
    FROM (
        SELECT *, unnest(range(0, len(words), 512)) AS first_token
        FROM (SELECT row_no, conversation_id, regexp_extract_all(text, '[A-Za-z0-9]+') AS words
            FROM chats WHERE language = 'English'))
),
to_classify AS (SELECT id, array_to_string(words, ' ') AS text FROM windows),
$head_predictions,
runs AS (
    SELECT *, first_token // 512
        - row_number() OVER (PARTITION BY row_no, predicted_topic ORDER BY first_token) AS run
    FROM windows JOIN head_predictions USING (id)
)
SELECT conversation_id, min(first_token) AS first_token, sum(len(words))::BIGINT AS token_count,
    predicted_topic, avg(probability) AS probability
FROM runs GROUP BY row_no, conversation_id, predicted_topic, run
