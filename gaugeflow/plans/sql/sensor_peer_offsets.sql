-- Each device's monthly median beside the median of its peers' medians in the same building.
WITH firsts AS (
    SELECT * FROM silver_readings
    QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY ingest_time) = 1
), levels AS (
    SELECT device_id, type, building, date_trunc('month', kafka_timestamp AT TIME ZONE 'UTC')::DATE AS month,
           count(*) AS readings, quantile_cont(value, 0.5) AS level
    FROM firsts WHERE isfinite(value) GROUP BY ALL HAVING count(*) >= 3
)
SELECT a.device_id, a.type, a.building, a.month, a.readings, a.level,
       count(*) AS peers, quantile_cont(b.level, 0.5) AS peer_level, a.level - quantile_cont(b.level, 0.5) AS level_offset
FROM levels a JOIN levels b ON a.type = b.type AND a.building = b.building AND a.month = b.month AND a.device_id <> b.device_id
GROUP BY a.device_id, a.type, a.building, a.month, a.readings, a.level HAVING count(*) >= 2
