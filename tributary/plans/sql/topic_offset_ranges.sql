-- Offset range and records per topic, batch and partition.
WITH recs AS (
    SELECT topic, "partition", "offset", "timestamp" FROM word_topic
    UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM txn_topic
    UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM profile_topic
)
SELECT topic,
       epoch_us("timestamp") // (CASE WHEN topic = 'word-lines' THEN 10000000 ELSE 1000000 END) AS batch_id,
       "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset, count(*) AS records
FROM recs GROUP BY ALL
