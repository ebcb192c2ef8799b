-- Records, value bytes and partitions per topic and batch.
WITH recs AS (
    SELECT topic, "partition", value, "timestamp" FROM word_topic
    UNION ALL SELECT topic, "partition", value, "timestamp" FROM txn_topic
    UNION ALL SELECT topic, "partition", value, "timestamp" FROM profile_topic
)
SELECT topic,
       epoch_us("timestamp") // (CASE WHEN topic = 'word-lines' THEN 10000000 ELSE 1000000 END) AS batch_id,
       count(*) AS records, coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
       count(DISTINCT "partition") AS partitions
FROM recs GROUP BY ALL
