-- Refunds of exactly what the customer paid within the hour before.
-- Times are returned as UTC wall-clock timestamps.
WITH raw AS (
    SELECT "partition", "offset", "timestamp", key, value, decode(value) AS v FROM txn_topic
), msgs AS (
    SELECT "partition", "offset", "timestamp", key, value,
           (v ->> '$.custid')::BIGINT AS custid, v ->> '$.city' AS city,
           (v ->> '$.transactamt')::DOUBLE AS transactamt, v ->> '$.updts' AS updts
    FROM raw
    WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT'
      AND coalesce(json_type(v, '$.custid') IN ('UBIGINT', 'BIGINT', 'NULL'), true)
      AND coalesce(json_type(v, '$.transactamt') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL'), true)
)
SELECT p.custid, p.transactamt AS amount, timezone('UTC', p."timestamp") AS bought_at, timezone('UTC', r."timestamp") AS refund_at
FROM msgs p JOIN msgs r ON p.custid = r.custid AND p.transactamt = -r.transactamt
 AND epoch_us(r."timestamp") - epoch_us(p."timestamp") BETWEEN 0 AND 3600000000
WHERE p.transactamt > 0
