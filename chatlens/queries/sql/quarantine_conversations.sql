WITH $chats
SELECT source, conversation_id,
    CASE WHEN message_count = 0 THEN 'no_messages'
        WHEN len(list_filter(conversation, lambda m: m.content IS NULL)) > 0 THEN 'null_content'
        WHEN entry_count = 0 THEN 'no_verdicts'
        WHEN entry_count <> message_count THEN 'length_mismatch'
        WHEN len(list_filter(openai_moderation, lambda e: e.flagged IS NULL)) > 0 THEN 'null_flag'
        WHEN language IS NULL OR language = '' THEN 'no_language'
    END AS reason,
    message_count, entry_count
FROM chats WHERE reason IS NOT NULL
