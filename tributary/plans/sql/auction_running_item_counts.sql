-- Valid records and distinct auctions per item over the whole feed.
WITH recs AS (
    SELECT value, rtrim(value, '~') AS rest FROM auction_feed
), f AS (
    SELECT CASE WHEN value = '' THEN [''] WHEN rest = '' THEN []::VARCHAR[]
                ELSE string_split(rest, '~') END AS fields
    FROM recs
)
SELECT fields[8] AS item, count(*) AS count, count(DISTINCT fields[1]) AS auctions
FROM f WHERE len(fields) >= 8 GROUP BY ALL
