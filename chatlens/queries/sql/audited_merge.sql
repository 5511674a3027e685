WITH $chats
SELECT stage, count(row_no) AS row_count, coalesce(sum(message_count), 0)::BIGINT AS message_count,
    coalesce(sum(entry_count), 0)::BIGINT AS entry_count
FROM unnest(['a', 'b', 'combined']) AS stages(stage)
LEFT JOIN chats ON stage IN (source, 'combined')
GROUP BY stage
