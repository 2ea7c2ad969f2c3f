-- Messages and reading types per device and UTC day of send time, replays counted once.
WITH first_copies AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY ingest_time) AS _rn
        FROM silver_readings
    ) WHERE _rn = 1
)
SELECT device_id, to_timestamp(CAST(floor(epoch(kafka_timestamp) / 86400) AS BIGINT) * 86400) AS day,
       count(*) AS messages, count(DISTINCT type) AS types
FROM first_copies
GROUP BY device_id, to_timestamp(CAST(floor(epoch(kafka_timestamp) / 86400) AS BIGINT) * 86400)
