WITH $chats,
peaks AS (
    SELECT row_no, first(category ORDER BY confidence[k] DESC, k) AS top_category,
        max(confidence[k]) AS top_score
    FROM entries JOIN categories ON confidence[k] IS NOT NULL GROUP BY row_no
)
SELECT conversation_id, top_category, top_score FROM chats LEFT JOIN peaks USING (row_no)
