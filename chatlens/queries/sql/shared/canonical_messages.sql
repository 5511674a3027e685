list_transform(conversation, lambda m:
    CASE WHEN m IS NOT NULL THEN {'content': m.content, 'role': m.role} END)
