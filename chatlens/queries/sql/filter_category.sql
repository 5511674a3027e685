WITH $chats
SELECT conversation_id, language, message_count, entry_count, matching_entries, first_match
FROM chats JOIN (
    SELECT row_no, count(*)::INT AS matching_entries, min(entry_index) AS first_match
    FROM entries WHERE element.categories.hate GROUP BY row_no) USING (row_no)
