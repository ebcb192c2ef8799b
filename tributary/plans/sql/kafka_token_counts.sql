-- Occurrences of each token per 10-second batch of the word-lines topic.
WITH lines AS (
    SELECT epoch_us("timestamp") // 10000000 AS batch_id, decode(value) AS v FROM word_topic WHERE value IS NOT NULL
), toks AS (
    SELECT batch_id,
           unnest(CASE WHEN v = '' THEN [''] WHEN regexp_replace(v, ' +$', '') = '' THEN []::VARCHAR[]
                       ELSE string_split(regexp_replace(v, ' +$', ''), ' ') END) AS token
    FROM lines
)
SELECT batch_id, token, count(*) AS count FROM toks GROUP BY ALL
