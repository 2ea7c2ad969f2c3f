-- Time per floor and UTC day with a CO2 reading in force, and with one above 1000.
WITH firsts AS (
    SELECT * FROM silver_readings
    QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY ingest_time) = 1
), co2 AS (
    SELECT device_id, building, floor, value > 1000 AS high, epoch_us(kafka_timestamp) AS since
    FROM firsts WHERE type = 'co2' AND NOT isnan(value)
    QUALIFY row_number() OVER (PARTITION BY device_id, kafka_timestamp ORDER BY topic DESC, "partition" DESC, "offset" DESC) = 1
), held AS (
    SELECT *, least(since + 3600000000, lead(since) OVER (PARTITION BY device_id ORDER BY since)) AS until FROM co2
), days AS (
    SELECT building, floor, high, d AS day, greatest(since, d * 86400000000) AS since, least(until, (d + 1) * 86400000000) AS until
    FROM (SELECT *, unnest(range(since // 86400000000, (until - 1) // 86400000000 + 1)) AS d FROM held WHERE floor IS NOT NULL)
), both_kinds AS (
    SELECT 'measured' AS kind, * FROM days UNION ALL SELECT 'high', * FROM days WHERE high
), fresh AS (
    SELECT *, greatest(0, until - greatest(since, max(until) OVER (
        PARTITION BY kind, building, floor, day ORDER BY since, until ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))) AS added
    FROM both_kinds
)
SELECT building, floor, DATE '1970-01-01' + day::INT AS day,
       sum(added) FILTER (kind = 'measured') / 3600000000 AS measured_hours,
       coalesce(sum(added) FILTER (kind = 'high'), 0) / 3600000000 AS high_hours
FROM fresh GROUP BY ALL
