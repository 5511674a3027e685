WITH $chats,
texts AS (SELECT content AS text FROM messages),
$tokens,
per_text AS (
    SELECT text_no, count(*) AS tokens, count(valence) AS known
    FROM tokens LEFT JOIN lexicon USING (token) GROUP BY text_no
)
SELECT language, count(*) AS message_count,
    count(*) FILTER (coalesce(known, 0) = 0) AS unmatched_messages,
    coalesce(sum(tokens), 0)::BIGINT AS token_count,
    coalesce(sum(known), 0)::BIGINT AS matched_tokens,
    sum(known) / sum(tokens) AS coverage
FROM messages LEFT JOIN numbered_texts ON text = content LEFT JOIN per_text USING (text_no)
WHERE content IS NOT NULL GROUP BY language
