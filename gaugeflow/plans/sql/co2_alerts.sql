-- Longest runs of a device's consecutive CO2 readings above 1000, by send time; ended_at is the next reading's.
WITH co2 AS (
    SELECT *, lead(kafka_timestamp) OVER w AS next_at, row_number() OVER w AS n,
           row_number() OVER (PARTITION BY device_id, value > 1000 ORDER BY kafka_timestamp, topic, "partition", "offset") AS m
    FROM (
        SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY ingest_time) AS copy
        FROM silver_readings
    )
    WHERE copy = 1 AND type = 'co2' AND NOT isnan(value)
    WINDOW w AS (PARTITION BY device_id ORDER BY kafka_timestamp, topic, "partition", "offset")
)
SELECT arg_min(topic, n) AS topic, arg_min("partition", n) AS "partition", arg_min("offset", n) AS "offset", device_id,
       arg_min(struct_pack(v := building), n).v AS building, arg_min(struct_pack(v := floor), n).v AS floor,
       min(kafka_timestamp) AS started_at, arg_max(struct_pack(v := next_at), n).v AS ended_at,
       count(*) AS readings, max(value) AS peak_value
FROM co2
WHERE value > 1000
GROUP BY device_id, n - m
