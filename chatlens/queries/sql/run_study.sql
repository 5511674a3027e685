WITH $scored,
observations AS (
    SELECT 'toxicity_comparison' AS label, entries.flagged AS toxic, score AS value
    FROM scored JOIN entries USING (row_no)
    UNION ALL
    SELECT 'hate_comparison', entries.flagged, score
    FROM scored JOIN entries USING (row_no) JOIN memberships USING (row_no) WHERE category = 'hate'
    UNION ALL SELECT unnest(['toxicity_comparison', 'hate_comparison']), NULL, NULL
),
$tests
SELECT 'merge_corpora' AS stage, count(*) AS row_count, sum(turn)::DOUBLE AS headline FROM chats
UNION ALL SELECT 'conversation_sentiment', count(*), avg(score) FROM scored
UNION ALL SELECT 'category_report', 14, avg(score) FROM scored WHERE flagged
UNION ALL SELECT label, 1, cohen_d FROM tests
UNION ALL SELECT 'token_estimate', 1, coalesce(sum(length(text)), 0) / 4 FROM chats
UNION ALL (
    WITH $scored_messages
    SELECT 'message_sentiment', count(*), avg(score) FROM scored_messages)
