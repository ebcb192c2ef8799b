-- One current history row per transaction number: latest load, then larger amount, then larger customer.
-- Times are returned as UTC wall-clock timestamps.
SELECT * REPLACE (timezone('UTC', "loaded_at") AS "loaded_at") FROM (
SELECT DISTINCT ON (txnno) txnno, txndate, custno, amount, category, product, spendby, loaded_at
FROM txn_history
ORDER BY txnno, loaded_at DESC, amount DESC NULLS LAST, custno DESC NULLS LAST,
         txndate DESC NULLS LAST, category DESC NULLS LAST, product DESC NULLS LAST, spendby DESC NULLS LAST
)
