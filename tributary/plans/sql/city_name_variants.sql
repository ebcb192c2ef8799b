-- Written city forms sharing one normal form (NFC, trimmed, lower case).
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
, forms AS (
    SELECT city, lower(trim(nfc_normalize(city))) AS normal, count(*) AS messages
    FROM msgs WHERE city IS NOT NULL GROUP BY city
)
SELECT normal, city, messages FROM forms
WHERE normal IN (SELECT normal FROM forms GROUP BY normal HAVING count(*) >= 2)
