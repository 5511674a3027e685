WITH $chats,
$category_flags
SELECT * EXCLUDE (source) FROM category_flags
