-- Per country: rows, valid and invalid age flags, rows without a birth date.
WITH raw AS (
    SELECT "partition", "offset", "timestamp", decode(value) AS v FROM profile_topic
), objs AS (
    SELECT * FROM raw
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
), fields AS (
    SELECT c."partition", c."offset", c."timestamp", c.position::INTEGER AS position,
           epoch_us(c."timestamp") // 1000000 AS batch_id,
           e ->> '$.login.username' AS username, (v ->> '$.info.page')::BIGINT AS page,
           e ->> '$.name.first' AS first, (e ->> '$.dob.age')::BIGINT AS age, e ->> '$.email' AS email,
           e ->> '$.location.city' AS uscity, e ->> '$.location.coordinates.latitude' AS latitude,
           e ->> '$.location.coordinates.longitude' AS longitude, e ->> '$.location.country' AS country,
           e ->> '$.location.state' AS state, e ->> '$.location.timezone.offset' AS timezone_offset,
           e ->> '$.location.timezone.description' AS timezone_description, e ->> '$.cell' AS cell,
           try_strptime(substr(e ->> '$.dob.date', 1, 10), '%Y-%m-%d')::DATE AS dobdt
    FROM checked c WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b."partition" = c."partition" AND b."offset" = c."offset")
), flat AS (
    SELECT *, latitude || ',' || longitude AS coordinates,
           regexp_replace(cell, '[ ()-]', '', 'g') AS cellnumber,
           CASE WHEN floor(datediff('day', dobdt, DATE '2026-03-02') / 365) = age THEN 'valid' ELSE 'invalid' END AS ageflag
    FROM fields
)
SELECT country, count(*) AS rows, count(*) FILTER (WHERE ageflag = 'valid') AS valid,
       count(*) FILTER (WHERE ageflag <> 'valid') AS invalid, count(*) FILTER (WHERE dobdt IS NULL) AS no_birth_date
FROM flat GROUP BY ALL
