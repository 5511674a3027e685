WITH $chats,
texts AS (SELECT content AS text FROM messages WHERE language = 'English'),
$tokens
SELECT flagged, token, count(*) AS occurrences,
    count(DISTINCT (row_no, message_index)) AS message_count,
    occurrences * valence AS valence_total,
    abs(valence_total) / sum(abs(valence_total)) OVER (PARTITION BY flagged) AS weight_share
FROM messages JOIN numbered_texts ON text = content
JOIN tokens USING (text_no) JOIN lexicon USING (token)
WHERE language = 'English' AND flagged IS NOT NULL AND valence IS NOT NULL
GROUP BY flagged, token, valence
