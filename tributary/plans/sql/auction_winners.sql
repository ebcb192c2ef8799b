-- Highest bid of each auction; equal lines are one bid.
WITH lines AS (
    SELECT DISTINCT value, string_split(rtrim(value, '~'), '~') AS f FROM auction_feed
), bids AS (
    SELECT value, f[1] AS auction, f[8] AS item, f[4] AS bidder, f[2]::DOUBLE AS bid,
           CASE WHEN regexp_full_match(f[3], '-?[0-9]+([.][0-9]+)?') THEN f[3]::DOUBLE END AS bidtime
    FROM lines WHERE len(f) >= 8 AND regexp_full_match(f[2], '-?[0-9]+([.][0-9]+)?')
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY auction ORDER BY bid DESC, bidtime NULLS LAST, value) AS place,
           count(*) OVER (PARTITION BY auction) AS bids
    FROM bids
), counts AS (
    SELECT auction, count(DISTINCT bidder) AS bidders FROM bids GROUP BY auction
)
SELECT auction, item, bids, bidders, bid AS winning_bid, bidder AS winner
FROM ranked JOIN counts USING (auction) WHERE place = 1
