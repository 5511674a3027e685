WITH $scored,
bins AS (
    SELECT unnest([true, false]) AS flagged, bin_no::INT AS bin_no, -1 + bin_no / 8 AS lower_edge
    FROM range(16) AS numbered(bin_no)
),
counts AS (
    SELECT bins.*, count(score) AS conversation_count
    FROM bins LEFT JOIN judged ON judged.flagged = bins.flagged
        AND score >= lower_edge AND (score < lower_edge + 1 / 8 OR bin_no = 15)
    GROUP BY ALL
)
SELECT *, conversation_count / nullif(sum(conversation_count) OVER side, 0) AS share,
    sum(conversation_count) OVER (side ORDER BY bin_no)
        / nullif(sum(conversation_count) OVER side, 0) AS cumulative_share
FROM counts WINDOW side AS (PARTITION BY flagged)
