WITH $chats
SELECT 'entry' AS grain, flagged AS is_flagged, count(*) AS item_count FROM entries GROUP BY flagged
UNION ALL
SELECT 'conversation', flagged, count(*) FROM chats GROUP BY flagged
