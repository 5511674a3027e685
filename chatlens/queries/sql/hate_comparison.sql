WITH $scored,
compared AS (FROM scored JOIN memberships USING (row_no) WHERE category = 'hate'),
$entry_comparison
