-- Raw readings whose timestamp does not parse, counted by the form of the text.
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
),
formed AS (
    SELECT device_id, "timestamp",
           CASE WHEN "timestamp" IS NULL THEN 'null'
                WHEN trim("timestamp") = '' THEN 'empty'
                WHEN regexp_matches("timestamp", '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?[+-][0-9]{2}:[0-9]{2}$') THEN 'colon_offset'
                WHEN regexp_matches("timestamp", '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]+(Z|[+-][0-9]{2}([0-9]{2})?)$') THEN 'fractional_seconds'
                WHEN regexp_matches("timestamp", '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?$') THEN 'no_zone'
                WHEN regexp_matches("timestamp", '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN 'space_separator'
                WHEN regexp_matches("timestamp", '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}([0-9]{2})?)$') THEN 'impossible_date'
                ELSE 'other'
           END AS form
    FROM timed
    WHERE event_time IS NULL
)
SELECT form, count(*) AS readings, count(DISTINCT device_id) AS devices, min("timestamp") AS example
FROM formed
GROUP BY form
