rolled_up AS (
    SELECT row_no, list(flag ORDER BY k) AS f
    FROM (
        SELECT row_no, k,
            CASE WHEN bool_or(has[k]) THEN true
                WHEN listed AND count(has[k]) = count(entry_index) THEN false END AS flag
        FROM (SELECT row_no, openai_moderation IS NOT NULL AS listed, unnest(range(1, 12)) AS k
            FROM chats)
        LEFT JOIN entries USING (row_no) GROUP BY row_no, k, listed)
    GROUP BY row_no
),
category_flags AS (
    SELECT source, conversation_id, flagged, f[1] AS harassment, f[2] AS harassment_threatening,
        f[3] AS hate, f[4] AS hate_threatening, f[5] AS self_harm, f[6] AS self_harm_instructions,
        f[7] AS self_harm_intent, f[8] AS sexual, f[9] AS sexual_minors, f[10] AS violence,
        f[11] AS violence_graphic
    FROM chats JOIN rolled_up USING (row_no)
)
