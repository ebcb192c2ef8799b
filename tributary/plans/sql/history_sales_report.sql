-- Sales of the merged history at every level of detail.
WITH merged AS (
    SELECT DISTINCT ON (txnno) date_trunc('month', txndate)::DATE AS month, category, product, spendby, custno, amount
    FROM txn_history
    ORDER BY txnno, loaded_at DESC, amount DESC NULLS LAST, custno DESC NULLS LAST,
             txndate DESC NULLS LAST, category DESC NULLS LAST, product DESC NULLS LAST, spendby DESC NULLS LAST
)
SELECT concat_ws(',', CASE WHEN grouping(month) = 1 THEN 'month' END, CASE WHEN grouping(category) = 1 THEN 'category' END,
                 CASE WHEN grouping(product) = 1 THEN 'product' END, CASE WHEN grouping(spendby) = 1 THEN 'spendby' END) AS totalled,
       month, category, product, spendby, count(*) AS transactions, count(DISTINCT custno) AS customers, sum(amount) AS total
FROM merged GROUP BY CUBE (month, category, product, spendby)
