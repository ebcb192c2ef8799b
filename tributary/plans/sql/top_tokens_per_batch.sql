-- The three most frequent tokens of each 10-second batch, ties by token.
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
), counts AS (
    SELECT batch_id, coursename, count(*) AS count FROM toks GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY count DESC, coursename ASC) AS rank FROM counts
)
SELECT batch_id, rank::INTEGER AS rank, coursename, count FROM ranked WHERE rank <= 3
