-- Valid auction records per 10-second batch holding any line.
WITH recs AS (
    SELECT epoch_us(received_at) // 10000000 AS batch_id, value, rtrim(value, '~') AS rest FROM auction_feed
), f AS (
    SELECT batch_id, CASE WHEN value = '' THEN 1 WHEN rest = '' THEN 0
                          ELSE len(string_split(rest, '~')) END AS n
    FROM recs
)
SELECT batch_id, sum(CASE WHEN n >= 8 THEN 1 ELSE 0 END)::BIGINT AS total FROM f GROUP BY ALL
