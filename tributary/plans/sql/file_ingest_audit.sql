-- One row per landed file: batch, lines, blank lines, tokens, characters.
-- Times are returned as UTC wall-clock timestamps.
SELECT * REPLACE (timezone('UTC', "file_modified") AS "file_modified") FROM (
WITH lines AS (
    SELECT file_path, file_modified, value, regexp_replace(value, ' +$', '') AS rest FROM landed_lines
)
SELECT file_path,
       max(file_modified) AS file_modified,
       epoch_us(max(file_modified)) // 10000000 AS batch_id,
       count(*) AS lines,
       sum(CASE WHEN regexp_full_match(value, ' *') THEN 1 ELSE 0 END)::BIGINT AS blank_lines,
       sum(CASE WHEN value = '' THEN 1 WHEN rest = '' THEN 0 ELSE len(string_split(rest, ' ')) END)::BIGINT AS tokens,
       sum(length(value))::BIGINT AS chars
FROM lines GROUP BY file_path
)
