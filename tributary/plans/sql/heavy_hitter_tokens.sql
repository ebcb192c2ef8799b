-- Tokens making up at least one percent of all word-lines tokens.
WITH lines AS (
    SELECT decode(value) AS v FROM word_topic WHERE value IS NOT NULL
), toks AS (
    SELECT unnest(CASE WHEN v = '' THEN [''] WHEN regexp_replace(v, ' +$', '') = '' THEN []::VARCHAR[]
                       ELSE string_split(regexp_replace(v, ' +$', ''), ' ') END) AS token
    FROM lines
), counts AS (
    SELECT token, count(*) AS c FROM toks GROUP BY ALL
)
SELECT token, c::DOUBLE AS count_estimate FROM counts WHERE c >= 0.01 * (SELECT sum(c) FROM counts)
