-- Every transaction record decoded; corrupt records have all fields null.
WITH raw AS (
    SELECT topic, "partition", "offset", CASE WHEN json_valid(decode(value)) THEN decode(value) END AS v
    FROM txn_topic
), flagged AS (
    SELECT *, coalesce(json_type(v) = 'OBJECT'
      AND coalesce(json_type(v, '$.custid') IN ('UBIGINT', 'BIGINT', 'NULL'), true)
      AND coalesce(json_type(v, '$.transactamt') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL'), true), false) AS ok
    FROM raw
)
SELECT topic, "partition", "offset",
       CASE WHEN ok THEN (v ->> '$.custid')::BIGINT END AS custid,
       CASE WHEN ok THEN v ->> '$.firstname' END AS firstname,
       CASE WHEN ok THEN v ->> '$.city' END AS city,
       CASE WHEN ok THEN (v ->> '$.transactamt')::DOUBLE END AS transactamt,
       CASE WHEN ok THEN v ->> '$.createdt' END AS createdt,
       CASE WHEN ok THEN v ->> '$.updts' END AS updts,
       NOT ok AS corrupt
FROM flagged
