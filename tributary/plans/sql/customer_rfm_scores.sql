-- Recency, frequency and amount of every customer's old and new transactions, each scored from 1 to 5.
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
), merged AS (
    SELECT DISTINCT ON (txnno) txnno, txndate, custno, amount FROM txn_history
    ORDER BY txnno, loaded_at DESC, amount DESC NULLS LAST, custno DESC NULLS LAST, txndate DESC NULLS LAST
), bought AS (
    SELECT custno AS custid, txndate AS day, amount FROM merged WHERE custno IS NOT NULL
    UNION ALL
    SELECT custid, CAST(timezone('UTC', "timestamp") AS DATE), transactamt FROM firsts WHERE "offset" = first_offset
), figures AS (
    SELECT custid, CAST(DATE '2026-03-02' - max(day) AS INTEGER) AS recency_days, count(*) AS frequency,
           round(coalesce(sum(amount), 0), 2) AS monetary
    FROM bought GROUP BY custid HAVING max(day) IS NOT NULL
)
SELECT custid, recency_days, frequency, monetary,
       1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS r,
       1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS f,
       1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS m
FROM figures
