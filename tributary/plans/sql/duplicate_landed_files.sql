-- Landed files whose multiset of lines equals an earlier file's.
WITH files AS (
    SELECT file_path, max(file_modified) AS t, count(*) AS lines, list_sort(list(value)) AS content
    FROM landed_lines GROUP BY file_path
), groups AS (
    SELECT content, first(file_path ORDER BY t, file_path) AS original_path
    FROM files GROUP BY content HAVING count(*) > 1
)
SELECT f.file_path, g.original_path, f.lines
FROM files f JOIN groups g ON f.content = g.content
WHERE f.file_path <> g.original_path
