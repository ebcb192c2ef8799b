-- Transaction numbers whose history loads disagree on the amount.
-- Times are returned as UTC wall-clock timestamps.
SELECT * REPLACE (timezone('UTC', "first_loaded_at") AS "first_loaded_at", timezone('UTC', "latest_loaded_at") AS "latest_loaded_at") FROM (
SELECT txnno, count(*) AS loads, count(DISTINCT amount) + max((amount IS NULL)::INT) AS amounts,
       arg_min(struct_pack(a := amount), (loaded_at, amount IS NULL, -coalesce(amount, 0))).a AS first_amount,
       min(loaded_at) AS first_loaded_at,
       arg_max(struct_pack(a := amount), (loaded_at, amount IS NOT NULL, coalesce(amount, 0))).a AS latest_amount,
       max(loaded_at) AS latest_loaded_at
FROM txn_history GROUP BY txnno HAVING count(DISTINCT amount) + max((amount IS NULL)::INT) > 1
)
