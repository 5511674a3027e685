WITH $chats
SELECT category, conversation_id, message_index, min(content) AS content,
    sha256(category || '|' || conversation_id || '|' || message_index) AS ticket
FROM messages JOIN categories ON has[k] WHERE content IS NOT NULL
GROUP BY category, conversation_id, message_index
QUALIFY row_number() OVER (PARTITION BY category ORDER BY ticket) <= 50
