-- Silver readings with one spelling per building, type and unit, without values out of range by the standard type.
WITH firsts AS (
    SELECT * FROM silver_readings
    QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY ingest_time) = 1
), spelt AS (
    SELECT building, lower(trim(nfc_normalize(building))) AS name, count(*) AS n FROM firsts GROUP BY ALL
), standard AS (
    SELECT name, building FROM spelt QUALIFY row_number() OVER (PARTITION BY name ORDER BY n DESC, encode(building)) = 1
), renamed AS (
    SELECT f.* REPLACE (
        s.building AS building,
        CASE lower(trim(f.type)) WHEN 'temp' THEN 'temperature' WHEN 'humi' THEN 'humidity' WHEN 'pres' THEN 'pressure'
            WHEN 'nois' THEN 'noise' ELSE lower(trim(f.type)) END AS type,
        CASE f.unit WHEN 'degC' THEN '°C' WHEN '%RH' THEN '%' WHEN 'PPM' THEN 'ppm' WHEN 'mbar' THEN 'hPa' ELSE f.unit END AS unit)
    FROM firsts f LEFT JOIN standard s ON s.name = lower(trim(nfc_normalize(f.building)))
)
SELECT topic, "partition", "offset", device_id, building, floor, type, value, unit, event_time, kafka_timestamp FROM renamed
WHERE CASE type WHEN 'temperature' THEN value BETWEEN -40 AND 120 WHEN 'humidity' THEN value BETWEEN 0 AND 100
    WHEN 'co2' THEN value BETWEEN 0 AND 10000 ELSE true END
