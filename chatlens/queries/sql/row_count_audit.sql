WITH $chats
SELECT stage, count(row_no) AS row_count, coalesce(sum(message_count), 0)::BIGINT AS message_count,
    coalesce(sum(entry_count), 0)::BIGINT AS entry_count
FROM unnest(['raw_a', 'conformed_a', 'raw_b', 'combined', 'english']) AS stages(stage)
LEFT JOIN chats ON ends_with(stage, '_' || source) OR stage = 'combined'
    OR (stage = 'english' AND language = 'English')
GROUP BY stage
