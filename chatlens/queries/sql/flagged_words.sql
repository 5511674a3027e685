WITH $chats,
usable AS (
    FROM messages WHERE language = 'English' AND flagged IS NOT NULL AND content IS NOT NULL
),
uses AS (
    SELECT DISTINCT row_no, message_index, flagged,
        lower(unnest(regexp_extract_all(content, '[A-Za-z0-9]+'))) AS word
    FROM usable
)
SELECT word,
    count(*) FILTER (flagged) AS flagged_messages,
    count(*) FILTER (NOT flagged) AS unflagged_messages,
    (flagged_messages + 0.5)
        / ((SELECT count(*) FROM usable WHERE flagged) - flagged_messages + 0.5)
    / ((unflagged_messages + 0.5)
        / ((SELECT count(*) FROM usable WHERE NOT flagged) - unflagged_messages + 0.5))
            AS odds_ratio
FROM uses GROUP BY word HAVING count(*) >= 5
