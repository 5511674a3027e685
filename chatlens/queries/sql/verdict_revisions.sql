WITH $chats,
histories AS (
    SELECT first(flagged ORDER BY received_at, flagged DESC NULLS LAST) AS first_flagged,
        first(flagged ORDER BY received_at DESC, flagged DESC NULLS LAST) AS last_flagged
    FROM chats WHERE user_hash IS NOT NULL AND started_at IS NOT NULL
    GROUP BY conversation_id, user_hash, started_at HAVING min(received_at) < max(received_at)
)
SELECT *, count(*) AS conversation_count FROM histories GROUP BY ALL
