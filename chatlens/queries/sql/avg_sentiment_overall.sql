WITH $scored
SELECT avg(score) AS avg_sentiment, 'All Conversations' AS category FROM scored
