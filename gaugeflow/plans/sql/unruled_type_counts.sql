-- Bronze readings per type that no range rule matches exactly.
SELECT type, count(*) AS readings, count(DISTINCT device_id) AS devices,
       lower(regexp_replace(type, '^\s+|\s+$', '', 'g')) IN ('co2', 'humi', 'humidity', 'temp', 'temperature') AS looks_ruled
FROM bronze_readings
WHERE type NOT IN ('temperature', 'humidity', 'co2')
GROUP BY type
