-- Distance of each message's amount from its customer's past amounts.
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
), past AS (
    SELECT custno, count(amount) AS past_amounts, avg(amount) AS usual, stddev_samp(amount) AS spread
    FROM merged GROUP BY custno HAVING count(DISTINCT amount) >= 2
)
SELECT m."partition", m."offset", custid, transactamt, past_amounts, usual, spread, (transactamt - usual) / spread AS score
FROM msgs m JOIN past ON custid = custno WHERE transactamt IS NOT NULL
