-- Records per top-level field name and JSON value type among transaction messages that are JSON objects.
WITH objs AS (
    SELECT "partition", "offset", decode(value) AS v FROM txn_topic
    WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
), members AS (
    SELECT DISTINCT "partition", "offset", k AS field,
           json_type(v, '$."' || k || '"') AS t
    FROM (SELECT "partition", "offset", v, unnest(json_keys(v)) AS k FROM objs)
)
SELECT field,
       CASE WHEN t = 'VARCHAR' THEN 'string'
            WHEN t IN ('UBIGINT', 'BIGINT', 'HUGEINT') THEN 'integer'
            WHEN t = 'DOUBLE' THEN 'fraction'
            WHEN t = 'BOOLEAN' THEN 'boolean'
            WHEN t = 'NULL' THEN 'null'
            WHEN t = 'OBJECT' THEN 'object'
            WHEN t = 'ARRAY' THEN 'array' END AS json_type,
       count(*) AS records
FROM members GROUP BY ALL
