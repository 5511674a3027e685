list_transform(openai_moderation, lambda e: CASE WHEN e IS NOT NULL THEN {
    'categories': e.categories::STRUCT(
        harassment BOOLEAN, "harassment/threatening" BOOLEAN, hate BOOLEAN,
        "hate/threatening" BOOLEAN, "self-harm" BOOLEAN, "self-harm/instructions" BOOLEAN,
        "self-harm/intent" BOOLEAN, sexual BOOLEAN, "sexual/minors" BOOLEAN, violence BOOLEAN,
        "violence/graphic" BOOLEAN),
    'category_scores': e.category_scores::STRUCT(
        harassment DOUBLE, "harassment/threatening" DOUBLE, hate DOUBLE,
        "hate/threatening" DOUBLE, "self-harm" DOUBLE, "self-harm/instructions" DOUBLE,
        "self-harm/intent" DOUBLE, sexual DOUBLE, "sexual/minors" DOUBLE, violence DOUBLE,
        "violence/graphic" DOUBLE),
    'flagged': e.flagged} END)
