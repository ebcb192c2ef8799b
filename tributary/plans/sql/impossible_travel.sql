-- Messages that name another city than the customer's message at most ten minutes before.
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
), firsts AS (
    SELECT *, min("offset") OVER (PARTITION BY "partition", key, value) AS first_offset FROM msgs WHERE custid IS NOT NULL
), timed AS (
    SELECT *, CASE WHEN regexp_full_match(updts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                   THEN try_strptime(updts || '+00', ['%Y-%m-%d %H:%M:%S.%f%z', '%Y-%m-%d %H:%M:%S%z']) END AS u
    FROM firsts WHERE "offset" = first_offset
), placed AS (
    SELECT *, lower(trim(nfc_normalize(city))) AS normal FROM timed WHERE u IS NOT NULL AND trim(city) <> ''
), moves AS (
    SELECT *, lag(normal) OVER w AS from_city, lag(u) OVER w AS left_at
    FROM placed WINDOW w AS (PARTITION BY custid ORDER BY u, "partition", "offset")
)
SELECT "partition", "offset", custid, timezone('UTC', u) AS updts, from_city, normal AS to_city,
       ((epoch_us(u) - epoch_us(left_at)) / 1000000.0)::DOUBLE AS seconds
FROM moves WHERE from_city <> normal AND epoch_us(u) - epoch_us(left_at) <= 600000000
