-- Refunds with the customer's latest earlier purchase of at least that amount, a message or else one of the history.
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
), sent AS (
    SELECT * FROM (
        SELECT DISTINCT *, min("offset") OVER (PARTITION BY "partition", key, value) AS first_offset FROM msgs WHERE custid IS NOT NULL
    ) WHERE "offset" = first_offset AND transactamt <> 0
), merged AS (
    SELECT DISTINCT ON (txnno) txnno, txndate, custno, amount FROM txn_history
    ORDER BY txnno, loaded_at DESC, amount DESC NULLS LAST, custno DESC NULLS LAST, txndate DESC NULLS LAST
), refunds AS (
    SELECT "partition", "offset", "timestamp", custid, -transactamt AS refund FROM sent WHERE transactamt < 0
), new AS (
    SELECT r."partition", r."offset", arg_max(struct_pack(a := p.transactamt, p := p."partition", o := p."offset"),
                                              (p."timestamp", p."partition", p."offset")) AS best
    FROM refunds r JOIN sent p ON p.custid = r.custid AND p.transactamt >= r.refund
     AND (p."timestamp", p."partition", p."offset") < (r."timestamp", r."partition", r."offset")
    GROUP BY ALL
), old AS (
    SELECT r."partition", r."offset", arg_max(struct_pack(a := h.amount, t := h.txnno), (coalesce(h.txndate, DATE '0001-01-01'), h.txnno)) AS best
    FROM refunds r JOIN merged h ON h.custno = r.custid AND h.amount >= r.refund
    GROUP BY ALL
)
SELECT r."partition", r."offset", custid, refund, coalesce(new.best.a, old.best.a) AS purchase_amount,
       new.best.p AS purchase_partition, new.best.o AS purchase_offset, CASE WHEN new.best IS NULL THEN old.best.t END AS txnno
FROM refunds r LEFT JOIN new USING ("partition", "offset") LEFT JOIN old USING ("partition", "offset")
