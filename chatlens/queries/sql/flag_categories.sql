WITH $chats,
$category_flags
SELECT * EXCLUDE (flagged) FROM category_flags
