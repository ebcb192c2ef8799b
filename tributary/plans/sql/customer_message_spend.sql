-- Per customer: messages, amount total and extremes, first and last arrival.
-- Times are returned as UTC wall-clock timestamps.
SELECT * REPLACE (timezone('UTC', "first_seen") AS "first_seen", timezone('UTC', "last_seen") AS "last_seen") FROM (
WITH raw AS (
    SELECT "partition", "offset", "timestamp", key, value, decode(value) AS v FROM txn_topic
), msgs AS (
    SELECT "partition", "offset", "timestamp", key, value, epoch_us("timestamp") // 1000000 AS batch_id,
           (v ->> '$.custid')::BIGINT AS custid, v ->> '$.firstname' AS firstname, v ->> '$.city' AS city,
           (v ->> '$.transactamt')::DOUBLE AS transactamt, v ->> '$.createdt' AS createdt, v ->> '$.updts' AS updts
    FROM raw
    WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT'
      AND coalesce(json_type(v, '$.custid') IN ('UBIGINT', 'BIGINT', 'NULL'), true)
      AND coalesce(json_type(v, '$.transactamt') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL'), true)
)
SELECT custid, count(*) AS messages, sum(transactamt) AS total, min(transactamt) AS min_amount,
       max(transactamt) AS max_amount, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM msgs WHERE custid IS NOT NULL GROUP BY ALL
)
