-- Records that each commit newly covers, and how long they had waited in the log.
-- Times are returned as UTC wall-clock timestamps.
WITH recs AS (
    SELECT topic, "partition", "offset", "timestamp" FROM word_topic
    UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM txn_topic
    UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM profile_topic
), commits AS (
    SELECT *, coalesce(lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                                                   ORDER BY committed_at, committed_offset), -1) AS before
    FROM (SELECT DISTINCT group_id, topic, "partition", committed_at, committed_offset FROM consumer_offsets)
    WHERE (topic, "partition") IN (SELECT (topic, "partition") FROM recs)
)
SELECT c.group_id, c.topic, c."partition", timezone('UTC', c.committed_at) AS committed_at, c.committed_offset,
       count(r."offset") AS records,
       avg((epoch_us(c.committed_at) - epoch_us(r."timestamp")) / 1000000.0) AS mean_wait,
       max((epoch_us(c.committed_at) - epoch_us(r."timestamp")) / 1000000.0)::DOUBLE AS max_wait
FROM commits c LEFT JOIN recs r
  ON r.topic = c.topic AND r."partition" = c."partition" AND r."offset" >= c.before AND r."offset" < c.committed_offset
GROUP BY ALL
