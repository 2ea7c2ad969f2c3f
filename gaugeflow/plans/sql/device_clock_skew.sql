-- Devices with a reading whose event time is more than a day from its send time.
WITH first_copies AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY ingest_time) AS _rn
        FROM silver_readings
    ) WHERE _rn = 1
),
skews AS (
    SELECT device_id, (epoch_us(event_time) - epoch_us(kafka_timestamp)) / 1000000.0 AS skew
    FROM first_copies
)
SELECT device_id, count(*) AS readings, count(*) FILTER (WHERE abs(skew) > 86400) AS skewed,
       min(skew) AS min_skew_s, max(skew) AS max_skew_s
FROM skews
GROUP BY device_id
HAVING count(*) FILTER (WHERE abs(skew) > 86400) > 0
