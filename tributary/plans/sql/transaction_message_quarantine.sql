-- Unusable transaction records with the first reason that rejects each.
WITH raw AS (
    SELECT topic, "partition", "offset", decode(value) AS v FROM txn_topic
), reasons AS (
    SELECT topic, "partition", "offset", v,
           CASE WHEN v IS NULL THEN 'null_value'
                WHEN NOT json_valid(v) OR json_type(v) <> 'OBJECT' THEN 'not_json'
                WHEN NOT coalesce(json_type(v, '$.custid') IN ('UBIGINT', 'BIGINT', 'NULL'), true)
                  OR NOT coalesce(json_type(v, '$.transactamt') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL'), true)
                THEN 'bad_type' END AS reason
    FROM raw
)
SELECT topic, "partition", "offset", reason, v AS value FROM reasons WHERE reason IS NOT NULL
