-- Silver with one row per position: the earliest-ingested copy.
WITH first_copies AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY ingest_time) AS _rn
        FROM silver_readings
    ) WHERE _rn = 1
)
SELECT device_id, building, floor, type, value, unit, event_time, ingest_time,
       topic, "partition", "offset", kafka_timestamp, kafka_key, raw_json
FROM first_copies
