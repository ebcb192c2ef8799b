-- Occurrences of each space-separated token per 10-second batch of landed files.
WITH lines AS (
    SELECT epoch_us(file_modified) // 10000000 AS batch_id, value,
           regexp_replace(value, ' +$', '') AS rest
    FROM landed_lines
), toks AS (
    SELECT batch_id,
           unnest(CASE WHEN value = '' THEN ['']
                       WHEN rest = '' THEN []::VARCHAR[]
                       ELSE string_split(rest, ' ') END) AS coursename
    FROM lines
)
SELECT batch_id, coursename, count(*) AS count FROM toks GROUP BY ALL
