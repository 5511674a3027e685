WITH $scored,
observations AS (SELECT model AS label, flagged AS toxic, score AS value FROM scored),
$tests
SELECT label AS model, n_toxic, n_non_toxic, mean_toxic, mean_non_toxic, t_value, dof, p_value
FROM tests
