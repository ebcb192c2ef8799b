-- Messages with their customer's history row that was loaded last when they arrived.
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
), loads AS (
    SELECT custno, loaded_at, max((txnno, coalesce(amount, -1e300))) AS latest FROM txn_history WHERE custno IS NOT NULL GROUP BY ALL
), known AS (
    SELECT m."partition", m."offset", m.custid, l.latest[1] AS txnno, l.latest[2] AS amount, l.loaded_at
    FROM msgs m ASOF LEFT JOIN loads l ON m.custid = l.custno AND m."timestamp" >= l.loaded_at
    WHERE m.custid IS NOT NULL
)
SELECT "partition", "offset", custid, txnno, nullif(amount, -1e300) AS amount, timezone('UTC', loaded_at) AS loaded_at FROM known
