-- Token counts in 30-second windows sliding by 10 seconds on record time.
WITH lines AS (
    SELECT epoch_us("timestamp") // 10000000 AS slot, decode(value) AS v FROM word_topic WHERE value IS NOT NULL
), toks AS (
    SELECT slot,
           unnest(CASE WHEN v = '' THEN [''] WHEN regexp_replace(v, ' +$', '') = '' THEN []::VARCHAR[]
                       ELSE string_split(regexp_replace(v, ' +$', ''), ' ') END) AS token
    FROM lines
), win AS (
    SELECT slot - unnest([0, 1, 2]) AS start_slot, token FROM toks
)
SELECT make_timestamp(start_slot * 10000000) AS window_start, token, count(*) AS count FROM win GROUP BY ALL
