-- Usable messages whose update time lags their arrival by more than an hour.
-- Times are returned as UTC wall-clock timestamps.
SELECT * REPLACE (timezone('UTC', "updts") AS "updts") FROM (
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
, timed AS (
    SELECT "partition", "offset", custid, "timestamp",
           CASE WHEN regexp_full_match(updts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN try_strptime(updts || '+00', ['%Y-%m-%d %H:%M:%S.%f%z', '%Y-%m-%d %H:%M:%S%z']) END AS u
    FROM msgs
)
SELECT "partition", "offset", custid, u AS updts,
       (epoch_us("timestamp") - epoch_us(u)) / 1000000.0::DOUBLE AS lag_seconds
FROM timed WHERE (epoch_us("timestamp") - epoch_us(u)) / 1000000.0::DOUBLE > 3600
)
