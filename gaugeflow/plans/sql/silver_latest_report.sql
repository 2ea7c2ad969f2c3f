-- The 20 most recently ingested Silver rows, ties by position descending.
SELECT * FROM silver_readings
ORDER BY ingest_time DESC, topic DESC, "partition" DESC, "offset" DESC
LIMIT 20
