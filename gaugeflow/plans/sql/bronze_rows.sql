-- Every Bronze row, unchanged.
SELECT device_id, building, floor, type, value, unit, event_time, ingest_time FROM bronze_readings
