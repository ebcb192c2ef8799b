-- Unusable profile responses with the first reason that rejects each.
WITH raw AS (
    SELECT "partition", "offset", decode(value) AS v FROM profile_topic
), elems AS (
    SELECT r.*, json_extract(v, '$.results[' || i || ']') AS e
    FROM raw r, range(CASE WHEN v IS NOT NULL AND json_valid(v) AND json_type(v, '$.results') = 'ARRAY'
                           THEN json_array_length(v, '$.results')::BIGINT ELSE 0 END) t(i)
), bad AS (
    SELECT "partition", "offset" FROM elems
    WHERE NOT (json_type(e) IN ('OBJECT', 'NULL')
           AND list_bool_and([coalesce(json_type(e, p) NOT IN ('OBJECT', 'ARRAY'), true) FOR p IN
                ['$.name.first', '$.location.city', '$.location.state', '$.location.country',
                 '$.location.coordinates.latitude', '$.location.coordinates.longitude',
                 '$.location.timezone.offset', '$.location.timezone.description', '$.email',
                 '$.login.username', '$.dob.date', '$.cell']])
           AND list_bool_and([coalesce(json_type(e, p) IN ('OBJECT', 'NULL'), true) FOR p IN
                ['$.name', '$.location', '$.location.coordinates', '$.location.timezone', '$.login', '$.dob']])
           AND coalesce(json_type(e, '$.dob.age') IN ('UBIGINT', 'BIGINT', 'NULL'), true))
    GROUP BY ALL
), reasons AS (
    SELECT "partition", "offset", v,
           CASE WHEN v IS NULL THEN 'null_value'
                WHEN NOT json_valid(v) OR json_type(v) <> 'OBJECT' THEN 'not_json'
                WHEN NOT coalesce(json_type(v, '$.results') IN ('ARRAY', 'NULL'), true)
                  OR NOT coalesce(json_type(v, '$.info') IN ('OBJECT', 'NULL'), true)
                  OR NOT coalesce(json_type(v, '$.info.page') IN ('UBIGINT', 'BIGINT', 'NULL'), true)
                  OR EXISTS (SELECT 1 FROM bad b WHERE b."partition" = raw."partition" AND b."offset" = raw."offset")
                THEN 'bad_type' END AS reason
    FROM raw
)
SELECT "partition", "offset", reason, v AS value FROM reasons WHERE reason IS NOT NULL
