-- Per transaction batch: history rows cached at the end of the first batch and present at the end of this one.
WITH b AS (
    SELECT DISTINCT epoch_us("timestamp") // 1000000 AS batch_id FROM txn_topic
), loads AS (
    SELECT epoch_us(loaded_at) AS t FROM txn_history
)
SELECT batch_id,
       (SELECT count(*) FROM loads WHERE t < ((SELECT min(batch_id) FROM b) + 1) * 1000000) AS cached_count,
       (SELECT count(*) FROM loads WHERE t < (b.batch_id + 1) * 1000000) AS live_count
FROM b
