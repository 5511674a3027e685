-- Needs texts(text).
numbered_texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, text, regexp_matches(text, '[a-z]') AS mixed_case
    FROM (SELECT DISTINCT text FROM texts WHERE text <> '')
),
tokens AS (
    SELECT text_no, place, mixed_case,
        regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+\z', '', 'g') AS core,
        CASE WHEN length(core) < 2 THEN piece ELSE core END AS spelling,
        lower(spelling) AS token
    FROM (
        SELECT text_no, mixed_case, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
        FROM (SELECT *, regexp_extract_all(text, '[^ \t\n\v\f\r]+') AS pieces FROM numbered_texts))
)
