-- Totals per city in the table of the enrichment job and in its document store.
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
), joined AS (
    SELECT m.city, m.transactamt, m."timestamp", m."partition", m."offset", h.txnno
    FROM msgs m JOIN txn_history h ON m.custid = h.custno
), stored AS (
    SELECT txnno, arg_max(struct_pack(city := city, amount := transactamt),
                          (epoch_us("timestamp") // 1000000, "partition", "offset")) AS d
    FROM joined GROUP BY txnno
), store AS (
    SELECT d.city AS city, count(*) AS documents, sum(d.amount) AS store_total FROM stored GROUP BY 1
), appended AS (
    SELECT city, sum(transactamt) AS table_total, count(*) AS joined_rows FROM joined GROUP BY city
)
SELECT a.city, a.table_total, a.joined_rows, coalesce(s.documents, 0) AS documents, s.store_total
FROM appended a LEFT JOIN store s ON a.city IS NOT DISTINCT FROM s.city
