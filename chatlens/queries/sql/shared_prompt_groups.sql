WITH RECURSIVE sent AS (
    WITH $chats
    SELECT DISTINCT user_hash, content FROM messages
    WHERE user_hash IS NOT NULL AND role = 'user' AND length(content) >= 40 AND flagged
),
reached(user_hash, origin) AS (
    SELECT user_hash, user_hash FROM sent
    UNION
    SELECT other.user_hash, origin
    FROM reached JOIN sent own USING (user_hash) JOIN sent other USING (content)
    WHERE origin < other.user_hash
),
members AS (SELECT user_hash, min(origin) AS group_id FROM reached GROUP BY user_hash)
SELECT * FROM members JOIN (
    SELECT group_id, count(DISTINCT user_hash) AS group_size,
        count(DISTINCT content) AS group_prompts
    FROM members JOIN sent USING (user_hash) GROUP BY group_id) USING (group_id)
