-- Records older than some record at a lower offset of their partition.
-- Times are returned as UTC wall-clock timestamps.
SELECT * REPLACE (timezone('UTC', "timestamp") AS "timestamp") FROM (
WITH recs AS (
    SELECT topic, "partition", "offset", "timestamp" FROM word_topic
    UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM txn_topic
    UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM profile_topic
), prior AS (
    SELECT *, max(epoch_us("timestamp")) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p
    FROM recs
)
SELECT topic, "partition", "offset", "timestamp", (p - epoch_us("timestamp")) / 1000000.0::DOUBLE AS lag_seconds
FROM prior WHERE epoch_us("timestamp") < p
)
