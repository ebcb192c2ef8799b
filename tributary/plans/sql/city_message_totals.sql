-- Per city: usable messages, amount total and null amounts.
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
SELECT city, count(*) AS messages, sum(transactamt) AS transactsum,
       count(*) FILTER (WHERE transactamt IS NULL) AS null_amounts
FROM msgs GROUP BY ALL
