-- Positions stored more than once in Silver.
SELECT topic, "partition", "offset", count(*) AS copies,
       min(ingest_time) AS first_ingest_time, max(ingest_time) AS last_ingest_time
FROM silver_readings
GROUP BY topic, "partition", "offset"
HAVING count(*) >= 2
