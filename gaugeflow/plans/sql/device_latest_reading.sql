-- Each (device_id, type)'s latest reading by event time, send time, partition, offset.
SELECT device_id, type, building, floor, value, unit, event_time, kafka_timestamp
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY device_id, type
        ORDER BY event_time DESC, kafka_timestamp DESC, "partition" DESC, "offset" DESC) AS _rn
    FROM silver_readings
) WHERE _rn = 1
