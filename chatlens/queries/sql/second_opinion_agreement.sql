WITH pairs AS (
    SELECT language, e.flagged, o.toxicity, o.toxicity >= 0.5 AS agrees,
        rank() OVER (PARTITION BY language ORDER BY o.toxicity)
            + (count(*) OVER (PARTITION BY language, o.toxicity) - 1) / 2 AS mean_rank
    FROM (SELECT language, unnest(openai_moderation) AS e, unnest(second_opinion) AS o FROM chats_a)
    WHERE e.flagged IS NOT NULL AND o.toxicity IS NOT NULL
),
tallies AS (
    SELECT language,
        count(*) FILTER (flagged AND agrees) AS both_yes,
        count(*) FILTER (flagged AND NOT agrees) AS only_first,
        count(*) FILTER (NOT flagged AND agrees) AS only_second,
        count(*) FILTER (NOT flagged AND NOT agrees) AS both_no,
        avg((flagged = agrees)::INT) AS observed,
        avg(flagged::INT) * avg(agrees::INT)
            + avg(1 - flagged::INT) * avg(1 - agrees::INT) AS by_chance,
        both_yes + only_first AS n1, only_second + both_no AS n0,
        sum(mean_rank) FILTER (flagged) AS rank_sum
    FROM pairs GROUP BY language
)
SELECT language, both_yes, only_first, only_second, both_no,
    (observed - by_chance) / nullif(1 - by_chance, 0) AS kappa,
    (rank_sum - n1 * (n1 + 1) / 2) / nullif(n1 * n0, 0) AS auc
FROM tallies
