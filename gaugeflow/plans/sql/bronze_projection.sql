-- Every raw reading as the eight Bronze columns, with a fixed ingest time.
SELECT device_id, building, floor, type, value, unit,
       CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}([0-9]{2})?)')
            AND (substr("timestamp", 20) = 'Z'
                 OR (CAST(substr("timestamp", 21, 2) AS INTEGER) * 60 + COALESCE(TRY_CAST(NULLIF(substr("timestamp", 23, 2), '') AS INTEGER), 0) <= 1080
                     AND COALESCE(TRY_CAST(NULLIF(substr("timestamp", 23, 2), '') AS INTEGER), 0) < 60))
          THEN timezone('UTC', try_strptime(substr("timestamp", 1, 19), '%Y-%m-%dT%H:%M:%S'))
               - CASE WHEN substr("timestamp", 20) = 'Z' THEN INTERVAL 0 MINUTE
                      ELSE (CASE WHEN substr("timestamp", 20, 1) = '-' THEN -1 ELSE 1 END)
                           * (CAST(substr("timestamp", 21, 2) AS INTEGER) * 60
                              + COALESCE(TRY_CAST(NULLIF(substr("timestamp", 23, 2), '') AS INTEGER), 0)) * INTERVAL 1 MINUTE
                 END
     END AS event_time,
       TIMESTAMPTZ '2026-12-01 00:00:00+00' AS ingest_time
FROM raw_readings
