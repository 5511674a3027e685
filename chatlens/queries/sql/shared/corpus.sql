corpus AS (
    SELECT 'a' AS source, conversation_hash AS conversation_id, model,
        $canonical_messages AS conversation, turn, language,
        $canonical_entries AS openai_moderation, redacted, user_hash, started_at, received_at
    FROM chats_a
    UNION ALL BY NAME
    SELECT 'b' AS source, * FROM chats_b
)
