WITH $chats,
members AS (
    SELECT category, coalesce(list(row_no) FILTER (row_no IS NOT NULL), []) AS row_nos
    FROM categories LEFT JOIN memberships USING (category) GROUP BY category
)
SELECT a.category AS category_a, b.category AS category_b,
    len(a.row_nos) AS count_a, len(b.row_nos) AS count_b,
    len(list_intersect(a.row_nos, b.row_nos)) AS count_both,
    count_both / nullif(count_a + count_b - count_both, 0) AS jaccard,
    count_both * (SELECT count(*) FROM chats) / nullif(count_a * count_b, 0) AS lift
FROM members a JOIN members b ON a.category < b.category
