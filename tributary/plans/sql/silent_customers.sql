-- Silences of over thirty minutes after a customer's messages, up to the end of the log.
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
), following AS (
    SELECT custid, "timestamp", "partition", "offset",
           lead("timestamp") OVER w AS returned_at, lag("timestamp") OVER w AS before
    FROM msgs WHERE custid IS NOT NULL WINDOW w AS (PARTITION BY custid ORDER BY "timestamp", "partition", "offset")
), numbered AS (
    SELECT *, sum((epoch_us("timestamp") - epoch_us(before) > 1800000000)::INT) OVER (
        PARTITION BY custid ORDER BY "timestamp", "partition", "offset") AS visit FROM following
), visits AS (
    SELECT custid, max("timestamp") AS silent_since, count(*) AS messages,
           arg_max(struct_pack(r := returned_at), ("timestamp", "partition", "offset")).r AS returned_at
    FROM numbered GROUP BY custid, coalesce(visit, 0)
)
SELECT custid, timezone('UTC', silent_since) AS silent_since, messages, timezone('UTC', returned_at) AS returned_at
FROM visits
WHERE returned_at IS NOT NULL OR (SELECT epoch_us(max("timestamp")) FROM txn_topic) - epoch_us(silent_since) > 1800000000
