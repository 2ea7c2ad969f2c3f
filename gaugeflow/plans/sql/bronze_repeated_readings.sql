-- Readings stored more than once in Bronze.
SELECT device_id, building, floor, type, value, unit, event_time,
       count(*) AS copies, count(DISTINCT ingest_time) AS batches
FROM bronze_readings
GROUP BY device_id, building, floor, type, value, unit, event_time
HAVING count(*) >= 2
