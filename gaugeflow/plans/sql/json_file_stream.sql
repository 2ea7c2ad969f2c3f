-- The raw readings the landed files yield when read line by line with the fixed schema.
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
)
SELECT "timestamp", device_id, building, floor, type, value, unit FROM readings
