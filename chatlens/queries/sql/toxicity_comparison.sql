WITH $scored,
compared AS (FROM scored),
$entry_comparison
