WITH $scored_messages
SELECT cells.role, category, count(message_index) AS message_count, avg(score) AS avg_sentiment
FROM (SELECT *, unnest(['user', 'assistant']) AS role FROM categories) cells
LEFT JOIN scored_messages m ON m.role = cells.role AND has[k]
GROUP BY ALL
