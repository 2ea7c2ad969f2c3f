-- Silver rows whose key is missing or differs from the device id.
SELECT topic, "partition", "offset", ingest_time, kafka_key, device_id
FROM silver_readings
WHERE kafka_key IS NULL OR kafka_key IS DISTINCT FROM device_id
