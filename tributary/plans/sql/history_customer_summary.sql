-- Per history customer: rows, distinct transactions, amount total, date range.
SELECT custno, count(*) AS rows, count(DISTINCT txnno) AS transactions, sum(amount) AS total_amount,
       min(txndate) AS first_date, max(txndate) AS last_date
FROM txn_history WHERE custno IS NOT NULL GROUP BY custno
