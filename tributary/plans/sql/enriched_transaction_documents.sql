-- Latest joined row per history transaction number.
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
SELECT txnno, d.custid, d.city, d.firstname, d.amount, d.transactamt FROM (
    SELECT h.txnno,
           arg_max(struct_pack(custid := m.custid, city := m.city, firstname := m.firstname, amount := h.amount,
                               transactamt := m.transactamt),
                   (m.batch_id, m."partition", m."offset", h.loaded_at, h.amount IS NOT NULL, coalesce(h.amount, 0))) AS d
    FROM msgs m JOIN txn_history h ON m.custid = h.custno GROUP BY h.txnno
)
