WITH texts AS (SELECT text FROM opinions),
$scores,
predicted AS (
    SELECT actual_polarity, sentiment_score::DOUBLE AS score, $polarity AS predicted_polarity
    FROM opinions JOIN scores USING (text)
),
cells AS (
    SELECT actual_polarity, unnest(['positive', 'neutral', 'negative']) AS predicted_polarity
    FROM unnest(['positive', 'neutral', 'negative']) AS named(actual_polarity)
)
SELECT actual_polarity, predicted_polarity, count(score) AS text_count,
    text_count / nullif(sum(text_count) OVER (PARTITION BY actual_polarity), 0) AS share,
    avg(score) AS avg_sentiment
FROM cells LEFT JOIN predicted USING (actual_polarity, predicted_polarity)
GROUP BY actual_polarity, predicted_polarity
