-- (device_id, type) of every Bronze row, sorted by both.
SELECT device_id, type FROM bronze_readings ORDER BY device_id, type
