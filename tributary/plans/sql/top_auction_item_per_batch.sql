-- Items with the most valid records in each 10-second batch, ties kept.
WITH recs AS (
    SELECT epoch_us(received_at) // 10000000 AS batch_id, value, rtrim(value, '~') AS rest FROM auction_feed
), f AS (
    SELECT batch_id, CASE WHEN value = '' THEN [''] WHEN rest = '' THEN []::VARCHAR[]
                          ELSE string_split(rest, '~') END AS fields
    FROM recs
), counts AS (
    SELECT batch_id, fields[8] AS item, count(*) AS count FROM f WHERE len(fields) >= 8 GROUP BY ALL
)
SELECT batch_id, item, count FROM counts
QUALIFY count = max(count) OVER (PARTITION BY batch_id)
