-- Landed files whose numbered lines equal an earlier file's, byte for byte.
WITH files AS (
    SELECT file_path, max(file_modified) AS file_modified, count(*) AS lines,
           string_agg(CAST(line_number AS VARCHAR) || ':' || line, chr(10) ORDER BY line_number) AS content
    FROM landed_lines
    GROUP BY file_path
),
grouped AS (
    SELECT *, first_value(file_path) OVER (
        PARTITION BY lines, content ORDER BY file_modified, file_path) AS original_path
    FROM files
)
SELECT file_path, original_path, lines, file_modified
FROM grouped
WHERE file_path <> original_path
