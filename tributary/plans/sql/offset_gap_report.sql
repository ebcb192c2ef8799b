-- Offset span, records, missing offsets and gaps per topic partition.
WITH recs AS (
    SELECT topic, "partition", "offset" FROM word_topic
    UNION ALL SELECT topic, "partition", "offset" FROM txn_topic
    UNION ALL SELECT topic, "partition", "offset" FROM profile_topic
), steps AS (
    SELECT *, "offset" - lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS step FROM recs
)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS records,
       max("offset") - min("offset") + 1 - count(*) AS missing,
       count(*) FILTER (WHERE step > 1) AS gaps
FROM steps GROUP BY ALL
