$corpus,
categories AS (
    SELECT * FROM unnest([
        'harassment', 'harassment_threatening', 'hate', 'hate_threatening', 'self_harm',
        'self_harm_instructions', 'self_harm_intent', 'sexual', 'sexual_minors', 'violence',
        'violence_graphic']) WITH ORDINALITY AS named(category, k)
),
chats AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, *,
        coalesce(array_to_string(list_transform(conversation, lambda m: m.content), ' '), '')
            AS text,
        coalesce(len(conversation), 0)::INT AS message_count,
        coalesce(len(openai_moderation), 0)::INT AS entry_count,
        CASE WHEN len(list_filter(openai_moderation, lambda e: e.flagged)) > 0 THEN true
            WHEN len(list_filter(openai_moderation, lambda e: e.flagged IS NULL)) = 0 THEN false
        END AS flagged
    FROM corpus
),
entries AS (
    SELECT row_no, (place - 1)::INT AS entry_index, element, element.flagged,
        [c.harassment, c."harassment/threatening", c.hate, c."hate/threatening", c."self-harm",
            c."self-harm/instructions", c."self-harm/intent", c.sexual, c."sexual/minors",
            c.violence, c."violence/graphic"] AS has,
        [s.harassment, s."harassment/threatening", s.hate, s."hate/threatening", s."self-harm",
            s."self-harm/instructions", s."self-harm/intent", s.sexual, s."sexual/minors",
            s.violence, s."violence/graphic"] AS confidence
    FROM (
        SELECT *, element.categories AS c, element.category_scores AS s
        FROM (
            SELECT row_no, unnest(openai_moderation) AS element,
                generate_subscripts(openai_moderation, 1) AS place
            FROM chats))
),
memberships AS (
    SELECT DISTINCT row_no, category, k FROM entries JOIN categories ON has[k]
),
messages AS (
    SELECT m.* EXCLUDE (message), message.role, message.content, flagged, has, confidence
    FROM (
        SELECT row_no, source, conversation_id, model, language, user_hash,
            flagged AS conversation_flagged, unnest(conversation) AS message,
            (generate_subscripts(conversation, 1) - 1)::INT AS message_index
        FROM chats) m
    LEFT JOIN entries e ON e.row_no = m.row_no AND e.entry_index = m.message_index
)
