WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(doc_id, 9223372036854775807) AS turn,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (
    SELECT row_id, turn, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
),
windows AS (
    SELECT row_id, turn, place, list(word) OVER ahead AS phrase
    FROM words
    WINDOW ahead AS (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY len(phrase) = 13
),
repeats AS (SELECT row_id, place FROM windows QUALIFY min(turn) OVER (PARTITION BY phrase) < turn),
removed AS (SELECT row_id, unnest(range(place, place + 13)) AS place FROM repeats),
kept AS (
    SELECT row_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN removed USING (row_id, place)
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (row_id)
