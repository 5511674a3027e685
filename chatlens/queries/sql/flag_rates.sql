WITH $chats,
counts AS (
    SELECT model, language, count(*) AS conversation_count, count(flagged) AS judged_count,
        count(*) FILTER (flagged) AS toxic_count, nullif(judged_count, 0) AS n,
        toxic_count / n AS toxic_rate, 1.96::DOUBLE AS z,
        (toxic_rate + z * z / (2 * n)) / (1 + z * z / n) AS centre,
        z * sqrt(toxic_rate * (1 - toxic_rate) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS reach
    FROM chats GROUP BY model, language
)
SELECT * EXCLUDE (n, z, centre, reach),
    (centre - reach) * sign(toxic_count) + 0 AS rate_low, centre + reach AS rate_high
FROM counts
