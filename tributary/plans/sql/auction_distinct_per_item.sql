-- Valid records and distinct auctions per 10-second batch and item.
WITH recs AS (
    SELECT epoch_us(received_at) // 10000000 AS batch_id, value, rtrim(value, '~') AS rest FROM auction_feed
), f AS (
    SELECT batch_id, CASE WHEN value = '' THEN [''] WHEN rest = '' THEN []::VARCHAR[]
                          ELSE string_split(rest, '~') END AS fields
    FROM recs
)
SELECT batch_id, fields[8] AS item, count(*) AS records, count(DISTINCT fields[1]) AS auctions
FROM f WHERE len(fields) >= 8 GROUP BY ALL
