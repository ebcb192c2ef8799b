-- Enrichment city sums over the records a restarted txn-enricher reads.
WITH starts AS (
    SELECT "partition", start_offset FROM (WITH recs AS (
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
LEFT JOIN latest l ON l.group_id = c.group_id AND l.topic = c.topic AND l."partition" = e."partition") r
    WHERE r.group_id = 'txn-enricher' AND r.topic = 'txn-events'
), raw AS (
    SELECT t."partition", t."offset", t."timestamp", t.key, t.value, decode(t.value) AS v
    FROM txn_topic t JOIN starts s ON t."partition" = s."partition" WHERE t."offset" >= s.start_offset
), msgs AS (
    SELECT "partition", "offset", "timestamp", key, value, epoch_us("timestamp") // 1000000 AS batch_id,
           (v ->> '$.custid')::BIGINT AS custid, v ->> '$.firstname' AS firstname, v ->> '$.city' AS city,
           (v ->> '$.transactamt')::DOUBLE AS transactamt, v ->> '$.createdt' AS createdt, v ->> '$.updts' AS updts
    FROM raw
    WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT'
      AND coalesce(json_type(v, '$.custid') IN ('UBIGINT', 'BIGINT', 'NULL'), true)
      AND coalesce(json_type(v, '$.transactamt') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL'), true)
)
SELECT m.batch_id, m.city, sum(m.transactamt) AS transactsum
FROM msgs m JOIN txn_history h ON m.custid = h.custno GROUP BY ALL
