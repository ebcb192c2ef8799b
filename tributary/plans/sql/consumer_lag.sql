-- Latest commit, log end and lag per consumer group and partition.
-- Times are returned as UTC wall-clock timestamps.
SELECT * REPLACE (timezone('UTC', "committed_at") AS "committed_at") FROM (
WITH recs AS (
    SELECT topic, "partition", "offset" FROM word_topic
    UNION ALL SELECT topic, "partition", "offset" FROM txn_topic
    UNION ALL SELECT topic, "partition", "offset" FROM profile_topic
), latest AS (
    SELECT group_id, topic, "partition",
           arg_max(committed_offset, (committed_at, committed_offset)) AS committed_offset,
           max(committed_at) AS committed_at
    FROM consumer_offsets GROUP BY ALL
), ends AS (
    SELECT topic, "partition", max("offset") + 1 AS log_end FROM recs GROUP BY ALL
)
SELECT l.group_id, l.topic, l."partition", l.committed_offset, l.committed_at, e.log_end,
       e.log_end - l.committed_offset AS offset_lag,
       (SELECT count(*) FROM recs r WHERE r.topic = l.topic AND r."partition" = l."partition"
                                      AND r."offset" >= l.committed_offset) AS records_behind
FROM latest l JOIN ends e ON l.topic = e.topic AND l."partition" = e."partition"
)
