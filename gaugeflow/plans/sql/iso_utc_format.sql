-- Bronze event times as whole-second UTC text ending in Z.
SELECT event_time, strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS timestamp_text
FROM bronze_readings
