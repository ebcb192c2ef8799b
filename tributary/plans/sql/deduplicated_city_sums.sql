-- City sums per batch after dropping messages re-sent within 60 seconds.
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
, kept AS (
    SELECT * FROM msgs a WHERE NOT EXISTS (
        SELECT 1 FROM txn_topic b
        WHERE b."partition" = a."partition" AND b."offset" < a."offset"
          AND b.key IS NOT DISTINCT FROM a.key AND b.value = a.value
          AND epoch_us(a."timestamp") - epoch_us(b."timestamp") BETWEEN 0 AND 60000000)
)
SELECT k.batch_id, k.city, sum(k.transactamt) AS transactsum
FROM kept k JOIN txn_history h ON k.custid = h.custno GROUP BY ALL
