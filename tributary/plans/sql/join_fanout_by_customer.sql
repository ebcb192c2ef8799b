-- Per customer: messages, history rows, joined rows and share of all joined rows.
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
)
, per AS (
    SELECT custid, count(*) AS messages FROM msgs WHERE custid IS NOT NULL GROUP BY ALL
), hist AS (
    SELECT custno, count(*) AS history_rows FROM txn_history WHERE custno IS NOT NULL GROUP BY ALL
), fan AS (
    SELECT p.custid, p.messages, coalesce(h.history_rows, 0) AS history_rows,
           p.messages * coalesce(h.history_rows, 0) AS joined_rows
    FROM per p LEFT JOIN hist h ON p.custid = h.custno
)
SELECT custid, messages, history_rows, joined_rows,
       CASE WHEN (SELECT sum(joined_rows) FROM fan) > 0 THEN joined_rows / (SELECT sum(joined_rows) FROM fan) END AS share
FROM fan
