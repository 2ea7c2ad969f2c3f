-- Readings over ten times the usual distance from their device's median.
WITH firsts AS (
    SELECT * FROM silver_readings
    QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY ingest_time) = 1
), numbers AS (
    SELECT * FROM firsts WHERE lower(value::VARCHAR) NOT LIKE '%nan%'
), middle AS (
    SELECT device_id, type, quantile_cont(value, 0.5) AS median_value
    FROM numbers WHERE isfinite(value) GROUP BY ALL HAVING count(*) >= 20
), usual AS (
    SELECT device_id, type, median_value, quantile_cont(abs(value - median_value), 0.5) AS spread
    FROM numbers JOIN middle USING (device_id, type) WHERE isfinite(value) GROUP BY ALL
)
SELECT topic, "partition", "offset", device_id, type, value, event_time, median_value, spread
FROM numbers JOIN usual USING (device_id, type)
WHERE abs(value - median_value) > 10 * spread
