-- Consecutive distinct send times of a device more than six hours apart.
WITH times AS (
    SELECT DISTINCT device_id, kafka_timestamp FROM silver_readings
),
pairs AS (
    SELECT device_id, kafka_timestamp AS last_seen,
           lead(kafka_timestamp) OVER (PARTITION BY device_id ORDER BY kafka_timestamp) AS next_seen
    FROM times
)
SELECT device_id, last_seen, next_seen, (epoch_us(next_seen) - epoch_us(last_seen)) / 1000000.0 AS silent_seconds
FROM pairs
WHERE next_seen IS NOT NULL AND epoch_us(next_seen) - epoch_us(last_seen) > CAST(21600000000 AS BIGINT)
