WITH raw_entries AS (
    SELECT 'a' AS source, e.checker, e.flagged, unnest(e.categories)
    FROM (SELECT unnest(openai_moderation) AS e FROM chats_a)
    UNION ALL BY NAME
    SELECT 'b' AS source, e.flagged, unnest(e.categories)
    FROM (SELECT unnest(openai_moderation) AS e FROM chats_b)
),
findings AS (
    SELECT source, checker,
        [harassment, "harassment/threatening", hate, "hate/threatening", "self-harm",
            "self-harm/instructions", "self-harm/intent", sexual, "sexual/minors",
            violence, "violence/graphic"] AS has,
        CASE WHEN flagged IS NULL THEN 'no_flag'
            WHEN list_contains(has, true) AND NOT flagged THEN 'unflagged_category'
            WHEN list_contains(has, true) THEN 'explained_flag'
            WHEN flagged AND (fraud OR spam) THEN 'dropped_category'
            WHEN list_count(has) < 11 THEN 'incomplete'
            WHEN flagged THEN 'unexplained_flag'
            ELSE 'clean'
        END AS finding
    FROM raw_entries
)
SELECT source, checker, finding, count(*) AS entry_count,
    count(*) / sum(count(*)) OVER (PARTITION BY source, checker) AS share
FROM findings GROUP BY source, checker, finding
