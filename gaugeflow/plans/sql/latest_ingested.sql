-- The 20 most recently ingested Bronze rows, every column breaking ties.
SELECT * FROM bronze_readings
ORDER BY ingest_time DESC, event_time DESC,
         device_id ASC NULLS FIRST, type ASC NULLS FIRST, building ASC NULLS FIRST, unit ASC NULLS FIRST,
         floor ASC NULLS FIRST, value ASC NULLS FIRST
LIMIT 20
