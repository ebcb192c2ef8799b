-- The ten most frequent non-null keys of each topic with their share.
WITH recs AS (
    SELECT topic, key FROM word_topic
    UNION ALL SELECT topic, key FROM txn_topic
    UNION ALL SELECT topic, key FROM profile_topic
), totals AS (
    SELECT topic, count(*) AS n FROM recs GROUP BY topic
), keys AS (
    SELECT topic, key, count(*) AS records FROM recs WHERE key IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY topic ORDER BY records DESC, key ASC) AS rank FROM keys
)
SELECT r.topic, r.rank::INTEGER AS rank, decode(r.key) AS key, r.records, r.records / t.n AS share
FROM ranked r JOIN totals t USING (topic) WHERE r.rank <= 10
