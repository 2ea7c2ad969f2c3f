-- Each distinct reading of Bronze and Silver with the rows each table holds for it.
SELECT device_id, building, floor, type, value, unit, event_time,
       count(*) FILTER (WHERE source = 'bronze') AS bronze_rows,
       count(*) FILTER (WHERE source = 'silver') AS silver_rows,
       min(ingest_time) AS first_ingest_time
FROM (
    SELECT device_id, building, floor, type, value, unit, event_time, ingest_time, 'bronze' AS source FROM bronze_readings
    UNION ALL
    SELECT device_id, building, floor, type, value, unit, event_time, ingest_time, 'silver' FROM silver_readings
)
GROUP BY ALL
