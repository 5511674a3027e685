SELECT conv_id::VARCHAR AS conversation_id,
    list({'content': text, 'role': role} ORDER BY conversations.turn, role, text) AS conversation,
    count(*) FILTER (role = 'user') AS turn
FROM conversations GROUP BY conv_id
