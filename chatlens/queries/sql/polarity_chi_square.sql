WITH $scored,
cells AS (
    SELECT flagged, polarity, count(score) AS observed
    FROM (SELECT unnest([true, false]) AS flagged, polarity
        FROM unnest(['positive', 'neutral', 'negative']) AS named(polarity))
    LEFT JOIN (SELECT flagged, score, $polarity AS polarity FROM judged) USING (flagged, polarity)
    GROUP BY flagged, polarity
),
fitted AS (
    SELECT *, coalesce(sum(observed) OVER (PARTITION BY flagged)
        * sum(observed) OVER (PARTITION BY polarity) / nullif(sum(observed) OVER (), 0),
        0) AS expected
    FROM cells
)
SELECT *, coalesce(sum(pow(observed - expected, 2) / nullif(expected, 0)) OVER (), 0) AS chi_square,
    sqrt(chi_square / nullif(sum(observed) OVER (), 0)) AS cramers_v
FROM fitted
