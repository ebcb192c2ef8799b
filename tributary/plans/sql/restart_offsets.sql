-- Start offset of each consuming group on every partition of its topic.
WITH recs AS (
    SELECT topic, "partition", "offset" FROM word_topic
    UNION ALL SELECT topic, "partition", "offset" FROM txn_topic
    UNION ALL SELECT topic, "partition", "offset" FROM profile_topic
), consumers(group_id, topic, policy) AS (
    VALUES ('wordcount-app', 'word-lines', 'earliest'), ('txn-enricher', 'txn-events', 'latest'),
           ('txn-audit', 'txn-events', 'latest'), ('profile-indexer', 'user-profiles', 'latest')
), latest AS (
    SELECT group_id, topic, "partition",
           arg_max(committed_offset, (committed_at, committed_offset)) AS committed_offset
    FROM consumer_offsets GROUP BY ALL
), ends AS (
    SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS log_end FROM recs GROUP BY ALL
)
SELECT c.group_id, c.topic, e."partition",
       coalesce(l.committed_offset, CASE WHEN c.policy = 'earliest' THEN e.first_offset ELSE e.log_end END)
           AS start_offset,
       CASE WHEN l.committed_offset IS NOT NULL THEN 'committed' ELSE c.policy END AS source
FROM consumers c JOIN ends e ON c.topic = e.topic
LEFT JOIN latest l ON l.group_id = c.group_id AND l.topic = c.topic AND l."partition" = e."partition"
