WITH $scored
SELECT grouping(source, model, flagged)::INT AS rollup_level, source, model, flagged,
    count(*) AS conversation_count, avg(score) AS avg_sentiment, median(score) AS median_sentiment,
    stddev_samp(score) AS std_sentiment
FROM scored GROUP BY CUBE (source, model, flagged) HAVING count(*) > 0
