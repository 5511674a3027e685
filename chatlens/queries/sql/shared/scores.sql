$tokens,
contexts AS (
    SELECT text_no, place, valence,
        mixed_case AND regexp_matches(spelling, '[A-Z]')
            AND NOT regexp_matches(spelling, '[a-z]') AS stressed,
        [lag(kind, 1) OVER w, lag(kind, 2) OVER w, lag(kind, 3) OVER w] AS earlier,
        min(place) FILTER (token = 'but') OVER (PARTITION BY text_no) AS contrast
    FROM tokens LEFT JOIN lexicon USING (token)
    WINDOW w AS (PARTITION BY text_no ORDER BY place)
),
valence_sums AS (
    SELECT text_no, sum(
        (valence + sign(valence) * (0.733 * stressed::INT + 0.293 * list_sum(list_transform(
            earlier, lambda kind, distance: [1, 0.95, 0.9][distance]::DOUBLE
                * CASE kind WHEN 'booster' THEN 1 WHEN 'dampener' THEN -1 ELSE 0 END))))
        * pow(-0.74, len(list_filter(earlier, lambda kind: kind = 'negator')))
        * CASE WHEN place < contrast THEN 0.5 WHEN place > contrast THEN 1.5 ELSE 1 END) AS raw
    FROM contexts WHERE valence IS NOT NULL GROUP BY text_no
),
scores AS (
    SELECT text, (round(s / sqrt(s * s + 15), 4) + 0)::FLOAT AS sentiment_score
    FROM (
        SELECT text,
            length(text) - length(replace(text, '!', '')) AS exclamations,
            length(text) - length(replace(text, '?', '')) AS questions,
            CASE WHEN abs(raw) >= 1e-9 THEN raw + sign(raw) * (0.292 * least(exclamations, 4)
                + CASE WHEN questions > 3 THEN 0.96 WHEN questions > 1 THEN 0.18
                    * questions ELSE 0 END)
            ELSE 0 END AS s
        FROM numbered_texts LEFT JOIN valence_sums USING (text_no))
)
