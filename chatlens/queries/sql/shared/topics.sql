topics AS (
    SELECT * FROM unnest([
        'Politics', 'Technology', 'Sports', 'Education', 'Health', 'Environment', 'Finance',
        'Entertainment', 'Science', 'Travel']) WITH ORDINALITY AS named(topic, k)
)
