-- Volume, null keys, tombstones and share of the topic per topic partition.
WITH recs AS (
    SELECT topic, "partition", key, value FROM word_topic
    UNION ALL SELECT topic, "partition", key, value FROM txn_topic
    UNION ALL SELECT topic, "partition", key, value FROM profile_topic
), parts AS (
    SELECT topic, "partition", count(*) AS records,
           coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
           count(*) FILTER (WHERE key IS NULL) AS null_keys,
           count(*) FILTER (WHERE value IS NULL) AS tombstones
    FROM recs GROUP BY ALL
)
SELECT *, records / sum(records) OVER (PARTITION BY topic) AS share FROM parts
