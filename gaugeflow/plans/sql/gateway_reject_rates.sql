-- Per gateway and landing day from the file path: files, lines, readings, kept, rejected share.
WITH classified AS (
    SELECT file_path, line_number, file_modified, line,
           CASE WHEN regexp_full_match(line, '[ \t\r\n]*') THEN 'blank'
                WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN 'object'
                WHEN json_valid(line) AND json_type(line) = 'ARRAY'
                     AND list_bool_and(list_transform(json_extract(line, '$[*]'), lambda e: json_type(e) = 'OBJECT'))
                     IS NOT FALSE THEN 'array'
                ELSE 'bad'
           END AS kind
    FROM landed_lines
),
elements AS (
    SELECT file_path, line_number, file_modified, CAST(line AS JSON) AS obj FROM classified WHERE kind = 'object'
    UNION ALL
    SELECT file_path, line_number, file_modified, unnest(json_extract(line, '$[*]')) AS obj FROM classified WHERE kind = 'array'
    UNION ALL
    SELECT file_path, line_number, file_modified, CAST(NULL AS JSON) AS obj FROM classified WHERE kind = 'bad'
),
readings AS (
    SELECT file_path, line_number, file_modified, CASE json_type(obj, '$."timestamp"') WHEN 'VARCHAR' THEN json_extract_string(obj, '$."timestamp"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(obj, '$."timestamp"') AS VARCHAR) END AS "timestamp",
           CASE json_type(obj, '$."device_id"') WHEN 'VARCHAR' THEN json_extract_string(obj, '$."device_id"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(obj, '$."device_id"') AS VARCHAR) END AS device_id,
           CASE json_type(obj, '$."building"') WHEN 'VARCHAR' THEN json_extract_string(obj, '$."building"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(obj, '$."building"') AS VARCHAR) END AS building,
           CASE WHEN json_type(obj, '$."floor"') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(CAST(json_extract(obj, '$."floor"') AS VARCHAR) AS INTEGER) END AS floor,
           CASE json_type(obj, '$."type"') WHEN 'VARCHAR' THEN json_extract_string(obj, '$."type"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(obj, '$."type"') AS VARCHAR) END AS type,
           CASE WHEN json_type(obj, '$."value"') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
                THEN CAST(json_extract(obj, '$."value"') AS DOUBLE)
                WHEN json_type(obj, '$."value"') = 'VARCHAR'
                THEN CASE json_extract_string(obj, '$."value"')
                         WHEN 'NaN' THEN CAST('NaN' AS DOUBLE)
                         WHEN 'Infinity' THEN CAST('Infinity' AS DOUBLE)
                         WHEN '+Infinity' THEN CAST('Infinity' AS DOUBLE)
                         WHEN '+INF' THEN CAST('Infinity' AS DOUBLE)
                         WHEN '-Infinity' THEN CAST('-Infinity' AS DOUBLE)
                         WHEN '-INF' THEN CAST('-Infinity' AS DOUBLE)
                     END
           END AS value,
           CASE json_type(obj, '$."unit"') WHEN 'VARCHAR' THEN json_extract_string(obj, '$."unit"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(obj, '$."unit"') AS VARCHAR) END AS unit
    FROM elements
),
timed AS (
    SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}([0-9]{2})?)')
            AND (substr("timestamp", 20) = 'Z'
                 OR (CAST(substr("timestamp", 21, 2) AS INTEGER) * 60 + COALESCE(TRY_CAST(NULLIF(substr("timestamp", 23, 2), '') AS INTEGER), 0) <= 1080
                     AND COALESCE(TRY_CAST(NULLIF(substr("timestamp", 23, 2), '') AS INTEGER), 0) < 60))
          THEN timezone('UTC', try_strptime(substr("timestamp", 1, 19), '%Y-%m-%dT%H:%M:%S'))
               - CASE WHEN substr("timestamp", 20) = 'Z' THEN INTERVAL 0 MINUTE
                      ELSE (CASE WHEN substr("timestamp", 20, 1) = '-' THEN -1 ELSE 1 END)
                           * (CAST(substr("timestamp", 21, 2) AS INTEGER) * 60
                              + COALESCE(TRY_CAST(NULLIF(substr("timestamp", 23, 2), '') AS INTEGER), 0)) * INTERVAL 1 MINUTE
                 END
     END AS event_time FROM readings
),
per_file_readings AS (
    SELECT file_path, count(*) AS readings,
           count(*) FILTER (WHERE device_id IS NOT NULL AND building IS NOT NULL AND type IS NOT NULL AND value IS NOT NULL AND event_time IS NOT NULL AND CASE type
           WHEN 'temperature' THEN COALESCE(NOT (isnan(value) OR CAST(value AS VARCHAR) ILIKE '%nan') AND value >= -40 AND value <= 120, FALSE)
           WHEN 'humidity' THEN COALESCE(NOT (isnan(value) OR CAST(value AS VARCHAR) ILIKE '%nan') AND value >= 0 AND value <= 100, FALSE)
           WHEN 'co2' THEN COALESCE(NOT (isnan(value) OR CAST(value AS VARCHAR) ILIKE '%nan') AND value >= 0 AND value <= 10000, FALSE)
           ELSE TRUE
       END) AS kept
    FROM timed GROUP BY file_path
),
per_file_lines AS (
    SELECT file_path, max(file_modified) AS file_modified, count(*) AS lines FROM landed_lines GROUP BY file_path
),
per_file AS (
    SELECT l.file_path, l.lines, COALESCE(r.readings, 0) AS readings, COALESCE(r.kept, 0) AS kept
    FROM per_file_lines l LEFT JOIN per_file_readings r ON r.file_path = l.file_path
)
SELECT NULLIF(regexp_extract(file_path, '(^|/)(gw-[^/]+)/', 2), '') AS gateway,
       CAST(NULLIF(regexp_extract(file_path, '(^|/)date=([0-9]{4}-[0-9]{2}-[0-9]{2})/', 2), '') AS DATE) AS landing_date,
       count(*) AS files, CAST(sum(lines) AS BIGINT) AS lines, CAST(sum(readings) AS BIGINT) AS readings,
       CAST(sum(kept) AS BIGINT) AS kept,
       CASE WHEN sum(readings) > 0 THEN 1 - sum(kept) / sum(readings) END AS rejected_share
FROM per_file
GROUP BY ALL
