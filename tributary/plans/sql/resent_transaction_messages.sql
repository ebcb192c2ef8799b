-- Records repeating an earlier record of their partition byte for byte.
WITH recs AS (
    SELECT "partition", "offset", "timestamp", key, value FROM txn_topic WHERE value IS NOT NULL
), firsts AS (
    SELECT "partition", key, value, min("offset") AS original_offset,
           arg_min("timestamp", "offset") AS original_ts
    FROM recs GROUP BY "partition", key, value
)
SELECT r."partition", r."offset", f.original_offset,
       (epoch_us(r."timestamp") - epoch_us(f.original_ts)) / 1000000.0::DOUBLE AS delay_seconds
FROM recs r JOIN firsts f
  ON r."partition" = f."partition" AND r.key IS NOT DISTINCT FROM f.key AND r.value = f.value
WHERE r."offset" > f.original_offset
