-- Each CO2 reading with the temperature and humidity last sent from its floor.
WITH firsts AS (
    SELECT * FROM silver_readings
    QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY ingest_time) = 1
), last_climate AS (
    SELECT c.topic, c."partition", c."offset", r.type,
           max({'at': r.kafka_timestamp, 't': r.topic, 'p': r."partition", 'o': r."offset", 'value': r.value}) AS m
    FROM firsts c JOIN firsts r
      ON r.building = c.building AND r.floor = c.floor AND r.kafka_timestamp <= c.kafka_timestamp
    WHERE c.type = 'co2' AND r.type IN ('temperature', 'humidity')
    GROUP BY ALL
)
SELECT c.topic, c."partition", c."offset", c.device_id, c.building, c.floor, c.kafka_timestamp, c.value AS co2,
       t.m.value AS temperature, t.m.at AS temperature_at, h.m.value AS humidity, h.m.at AS humidity_at
FROM firsts c
LEFT JOIN last_climate t ON (t.topic, t."partition", t."offset", t.type) = (c.topic, c."partition", c."offset", 'temperature')
LEFT JOIN last_climate h ON (h.topic, h."partition", h."offset", h.type) = (c.topic, c."partition", c."offset", 'humidity')
WHERE c.type = 'co2'
