-- Valid records as Silver rows with a fixed ingest time (valid UTF-8 only).
WITH decoded AS (
    SELECT CAST(decode(key) AS VARCHAR) AS kafka_key, CAST(decode(value) AS VARCHAR) AS raw_json,
           topic, "partition", "offset", "timestamp" AS kafka_timestamp
    FROM sensor_messages
),
bodies AS (
    SELECT *, CASE WHEN json_valid(raw_json) AND json_type(raw_json) = 'OBJECT' THEN raw_json END AS obj
    FROM decoded
),
parsed AS (
    SELECT kafka_key, raw_json, topic, "partition", "offset", kafka_timestamp,
           CASE json_type(obj, '$."timestamp"') WHEN 'VARCHAR' THEN json_extract_string(obj, '$."timestamp"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(obj, '$."timestamp"') AS VARCHAR) END AS "timestamp",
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
    FROM bodies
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
     END AS event_time FROM parsed
)
SELECT device_id, building, floor, type, value, unit, event_time, TIMESTAMPTZ '2026-12-01 00:00:00+00' AS ingest_time,
       topic, "partition", "offset", kafka_timestamp, kafka_key, raw_json
FROM timed
WHERE device_id IS NOT NULL AND building IS NOT NULL AND type IS NOT NULL AND value IS NOT NULL AND event_time IS NOT NULL AND CASE type
           WHEN 'temperature' THEN COALESCE(NOT (isnan(value) OR CAST(value AS VARCHAR) ILIKE '%nan') AND value >= -40 AND value <= 120, FALSE)
           WHEN 'humidity' THEN COALESCE(NOT (isnan(value) OR CAST(value AS VARCHAR) ILIKE '%nan') AND value >= 0 AND value <= 100, FALSE)
           WHEN 'co2' THEN COALESCE(NOT (isnan(value) OR CAST(value AS VARCHAR) ILIKE '%nan') AND value >= 0 AND value <= 10000, FALSE)
           ELSE TRUE
       END
