WITH $chats
SELECT conversation_id, entry_index, conversation[entry_index + 1].role AS role,
    conversation[entry_index + 1].content AS content, category AS top_category,
    list_max(confidence) AS top_score
FROM chats JOIN entries USING (row_no)
LEFT JOIN categories ON k = list_position(confidence, coalesce(list_max(confidence), -1))
WHERE entries.flagged
