-- Per item: valid records, numeric bids, lowest and highest bid, distinct bidders.
WITH recs AS (
    SELECT value, rtrim(value, '~') AS rest FROM auction_feed
), f AS (
    SELECT CASE WHEN value = '' THEN [''] WHEN rest = '' THEN []::VARCHAR[] ELSE string_split(rest, '~') END AS fields
    FROM recs
)
SELECT fields[8] AS item, count(*) AS records, count(try_cast(fields[2] AS DOUBLE)) AS bids,
       min(try_cast(fields[2] AS DOUBLE)) AS min_bid, max(try_cast(fields[2] AS DOUBLE)) AS max_bid,
       count(DISTINCT fields[4]) AS bidders
FROM f WHERE len(fields) >= 8 GROUP BY ALL
