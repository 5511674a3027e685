WITH $chats,
exposed AS (
    SELECT entry_index, flagged FROM entries
    QUALIFY count(*) FILTER (flagged) OVER (
        PARTITION BY row_no ORDER BY entry_index
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0
)
SELECT *, product(1 - first_flags / at_risk) OVER (ORDER BY entry_index) AS still_clean
FROM (
    SELECT entry_index, count(*) AS at_risk, count(*) FILTER (flagged) AS first_flags
    FROM exposed GROUP BY entry_index)
