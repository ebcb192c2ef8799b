-- Files, lines and path range of each 10-second batch of landed files.
WITH files AS (
    SELECT file_path, max(file_modified) AS t, count(*) AS lines FROM landed_lines GROUP BY file_path
)
SELECT epoch_us(t) // 10000000 AS batch_id, count(*) AS files, sum(lines)::BIGINT AS lines,
       min(file_path) AS first_path, max(file_path) AS last_path
FROM files GROUP BY 1
