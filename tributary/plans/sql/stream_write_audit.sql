-- Records read, usable and written per batch and partition of both streams.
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
), profile_raw AS (
    SELECT "partition", "offset", "timestamp", decode(value) AS v FROM profile_topic
), objs AS (
    SELECT * FROM profile_raw
    WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT'
      AND coalesce(json_type(v, '$.results') IN ('ARRAY', 'NULL'), true)
      AND coalesce(json_type(v, '$.info') IN ('OBJECT', 'NULL'), true)
      AND coalesce(json_type(v, '$.info.page') IN ('UBIGINT', 'BIGINT', 'NULL'), true)
), elems AS (
    SELECT o.*, i AS position, json_extract(v, '$.results[' || i || ']') AS e
    FROM objs o, range(CASE WHEN json_type(v, '$.results') = 'ARRAY' THEN json_array_length(v, '$.results')::BIGINT ELSE 0 END) t(i)
), checked AS (
    SELECT *,
           json_type(e) IN ('OBJECT', 'NULL')
           AND list_bool_and([coalesce(json_type(e, p) NOT IN ('OBJECT', 'ARRAY'), true) FOR p IN
                ['$.name.first', '$.location.city', '$.location.state', '$.location.country',
                 '$.location.coordinates.latitude', '$.location.coordinates.longitude',
                 '$.location.timezone.offset', '$.location.timezone.description', '$.email',
                 '$.login.username', '$.dob.date', '$.cell']])
           AND list_bool_and([coalesce(json_type(e, p) IN ('OBJECT', 'NULL'), true) FOR p IN
                ['$.name', '$.location', '$.location.coordinates', '$.location.timezone', '$.login', '$.dob']])
           AND coalesce(json_type(e, '$.dob.age') IN ('UBIGINT', 'BIGINT', 'NULL'), true) AS elem_ok
    FROM elems
), bad AS (
    SELECT "partition", "offset" FROM checked GROUP BY ALL HAVING NOT bool_and(elem_ok)
), txn_written AS (
    SELECT m."partition", m."offset", count(h.custno) AS written
    FROM msgs m LEFT JOIN txn_history h ON m.custid = h.custno GROUP BY ALL
), users AS (
    SELECT "partition", "offset",
           count(*) FILTER ((e ->> '$.dob.age')::BIGINT > 25 AND (e ->> '$.login.username') IS NOT NULL) AS written
    FROM checked WHERE elem_ok GROUP BY ALL
), profile_written AS (
    SELECT o."partition", o."offset", coalesce(u.written, 0) AS written
    FROM objs o LEFT JOIN users u USING ("partition", "offset")
    WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b."partition" = o."partition" AND b."offset" = o."offset")
), records AS (
    SELECT topic, "timestamp", r."partition", r."offset", w.written FROM txn_topic r LEFT JOIN txn_written w USING ("partition", "offset")
    UNION ALL
    SELECT topic, "timestamp", r."partition", r."offset", w.written FROM profile_topic r LEFT JOIN profile_written w USING ("partition", "offset")
)
SELECT topic, epoch_us("timestamp") // 1000000 AS batch_id, "partition", count(*) AS records, count(written) AS usable,
       coalesce(sum(written), 0)::BIGINT AS written, max("offset") + 1 AS stored_offset
FROM records GROUP BY ALL
