WITH $topics
SELECT id, topic, text || ' This text is about ' || topic || '.' AS prompt
FROM (SELECT id, text, unnest(range(1, 7)) AS k FROM topic_texts WHERE text IS NOT NULL)
JOIN topics USING (k)
