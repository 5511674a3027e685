WITH $chats
SELECT conversation_id,
    count(*) FILTER (source = 'a') AS rows_a, count(*) FILTER (source = 'b') AS rows_b,
    count(DISTINCT text) AS distinct_texts,
    count(*) FILTER (flagged) AS toxic_rows, count(*) FILTER (NOT flagged) AS non_toxic_rows
FROM chats GROUP BY conversation_id HAVING count(*) > 1
