WITH $chats
SELECT conversation_id, entry_index, element FROM chats JOIN entries USING (row_no)
