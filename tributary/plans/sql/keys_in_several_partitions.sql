-- Non-null keys found in more than one partition of their topic.
WITH recs AS (
    SELECT topic, "partition", key FROM word_topic
    UNION ALL SELECT topic, "partition", key FROM txn_topic
    UNION ALL SELECT topic, "partition", key FROM profile_topic
)
SELECT topic, decode(key) AS key, count(DISTINCT "partition") AS partitions, count(*) AS records
FROM recs WHERE key IS NOT NULL GROUP BY topic, key HAVING count(DISTINCT "partition") > 1
