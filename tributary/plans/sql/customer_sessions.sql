-- Each customer's messages in sessions that end after five minutes without one.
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
), gaps AS (
    SELECT *, coalesce(epoch_us(u) - epoch_us(lag(u) OVER (PARTITION BY custid ORDER BY u)) > 300000000, false) AS opens
    FROM timed WHERE u IS NOT NULL
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY custid ORDER BY u) AS session FROM gaps
)
SELECT custid, timezone('UTC', min(u)) AS started, timezone('UTC', max(u)) AS ended, count(*) AS messages, sum(transactamt) AS total
FROM numbered GROUP BY custid, session
