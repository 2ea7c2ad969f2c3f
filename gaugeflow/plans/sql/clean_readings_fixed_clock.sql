-- Valid raw readings as Bronze rows, ingest time fixed (the cleaning rule with a fixed clock).
WITH timed AS (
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
     END AS event_time FROM raw_readings
)
SELECT device_id, building, floor, type, value, unit, event_time, TIMESTAMPTZ '2026-12-01 00:00:00+00' AS ingest_time
FROM timed
WHERE device_id IS NOT NULL AND building IS NOT NULL AND type IS NOT NULL AND value IS NOT NULL AND event_time IS NOT NULL AND CASE type
           WHEN 'temperature' THEN COALESCE(NOT (isnan(value) OR CAST(value AS VARCHAR) ILIKE '%nan') AND value >= -40 AND value <= 120, FALSE)
           WHEN 'humidity' THEN COALESCE(NOT (isnan(value) OR CAST(value AS VARCHAR) ILIKE '%nan') AND value >= 0 AND value <= 100, FALSE)
           WHEN 'co2' THEN COALESCE(NOT (isnan(value) OR CAST(value AS VARCHAR) ILIKE '%nan') AND value >= 0 AND value <= 10000, FALSE)
           ELSE TRUE
       END
