WITH $chats,
observations AS (SELECT language AS label, flagged AS toxic, length(text) AS value FROM chats),
$tests
SELECT label AS language, n_toxic, n_non_toxic, mean_toxic, mean_non_toxic, pooled_std, cohen_d
FROM tests
