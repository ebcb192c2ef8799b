-- Occurrences of each token over all landed lines.
WITH lines AS (
    SELECT value, regexp_replace(value, ' +$', '') AS rest FROM landed_lines
), toks AS (
    SELECT unnest(CASE WHEN value = '' THEN ['']
                       WHEN rest = '' THEN []::VARCHAR[]
                       ELSE string_split(rest, ' ') END) AS coursename
    FROM lines
)
SELECT coursename, count(*) AS count FROM toks GROUP BY ALL
