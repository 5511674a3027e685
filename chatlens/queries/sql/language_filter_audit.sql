WITH texts AS MATERIALIZED (
    SELECT row_no, language AS row_language, message.language AS message_language,
        message.content AS text, flags[place] AS flagged
    FROM (
        SELECT row_no, language, flags, unnest(conversation) AS message,
            generate_subscripts(conversation, 1) AS place
        FROM (SELECT row_number() OVER () AS row_no, language, conversation,
            list_transform(openai_moderation, lambda e: e.flagged) AS flags FROM chats_a))
    WHERE message.content <> ''
),
$scores
SELECT row_language, message_language,
    CASE WHEN message_language IS NULL THEN 'unlabelled'
        WHEN message_language = 'English' AND row_language = 'English' THEN 'kept'
        WHEN message_language = 'English' THEN 'missed'
        WHEN row_language = 'English' THEN 'stray'
        ELSE 'dropped'
    END AS outcome,
    count(*) AS message_count, count(DISTINCT row_no) AS conversation_count,
    count(*) FILTER (flagged) AS flagged_count, avg(sentiment_score::DOUBLE) AS avg_sentiment,
    count(*) / sum(count(*)) OVER (PARTITION BY message_language) AS share
FROM texts JOIN scores USING (text) GROUP BY row_language, message_language
