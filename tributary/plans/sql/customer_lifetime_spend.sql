-- Old and new transactions of each customer; repeated loads and re-sent messages count once.
-- Times are returned as UTC wall-clock timestamps.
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
), merged AS (
    SELECT DISTINCT ON (txnno) txnno, txndate, custno, amount FROM txn_history
    ORDER BY txnno, loaded_at DESC, amount DESC NULLS LAST, custno DESC NULLS LAST, txndate DESC NULLS LAST
), old AS (
    SELECT custno AS custid, count(*) AS n, sum(amount) AS total, min(txndate) AS first_date
    FROM merged WHERE custno IS NOT NULL GROUP BY custno
), firsts AS (
    SELECT *, min("offset") OVER (PARTITION BY "partition", key, value) AS first_offset FROM msgs WHERE custid IS NOT NULL
), sent AS (
    SELECT custid, count(*) AS n, sum(transactamt) AS total, max("timestamp") AS last_seen,
           arg_max(struct_pack(firstname := firstname, city := city), ("timestamp", "partition", "offset")) AS latest
    FROM firsts WHERE "offset" = first_offset GROUP BY custid
)
SELECT custid, latest.firstname AS firstname, latest.city AS city, coalesce(old.n, 0) AS old_transactions,
       old.total AS old_total, coalesce(sent.n, 0) AS new_transactions, sent.total AS new_total,
       coalesce(old.total, 0) + coalesce(sent.total, 0) AS lifetime_total, first_date,
       timezone('UTC', last_seen) AS last_seen
FROM old FULL JOIN sent USING (custid)
