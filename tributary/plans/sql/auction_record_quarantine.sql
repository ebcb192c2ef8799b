-- Auction feed lines with fewer than 8 fields, with their field count.
-- Times are returned as UTC wall-clock timestamps.
SELECT * REPLACE (timezone('UTC', "received_at") AS "received_at") FROM (
WITH recs AS (
    SELECT received_at, value, rtrim(value, '~') AS rest FROM auction_feed
)
SELECT received_at, value,
       (CASE WHEN value = '' THEN 1 WHEN rest = '' THEN 0 ELSE len(string_split(rest, '~')) END)::INTEGER AS fields
FROM recs
WHERE (CASE WHEN value = '' THEN 1 WHEN rest = '' THEN 0 ELSE len(string_split(rest, '~')) END) < 8
)
