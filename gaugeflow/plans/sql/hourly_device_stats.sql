-- Per device, type and UTC hour of event time: count and non-NaN min, max, mean.
WITH first_copies AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY ingest_time) AS _rn
        FROM silver_readings
    ) WHERE _rn = 1
),
hours AS (
    SELECT device_id, type, value,
           to_timestamp(CAST(floor(epoch_us(event_time) / 3600000000) AS BIGINT) * 3600) AS window_start
    FROM first_copies
)
SELECT device_id, type, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS readings,
       min(value) FILTER (WHERE NOT (isnan(value) OR CAST(value AS VARCHAR) ILIKE '%nan')) AS min_value,
       max(value) FILTER (WHERE NOT (isnan(value) OR CAST(value AS VARCHAR) ILIKE '%nan')) AS max_value,
       avg(value) FILTER (WHERE NOT (isnan(value) OR CAST(value AS VARCHAR) ILIKE '%nan')) AS avg_value
FROM hours
GROUP BY device_id, type, window_start
