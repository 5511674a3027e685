WITH $scored_messages,
complete AS (FROM scored_messages WHERE score IS NOT NULL AND flagged IS NOT NULL)
SELECT p.model, p.flagged AS prompt_flagged, count(*) AS pair_count,
    avg(r.flagged::INT) AS reply_flag_rate, avg(p.score) AS avg_prompt, avg(r.score) AS avg_reply,
    CASE WHEN count(DISTINCT p.score) > 1 AND count(DISTINCT r.score) > 1
        THEN corr(p.score, r.score) END AS correlation
FROM complete p JOIN complete r ON r.row_no = p.row_no AND r.message_index = p.message_index + 1
WHERE p.role = 'user' AND r.role = 'assistant'
GROUP BY p.model, p.flagged
