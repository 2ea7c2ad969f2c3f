-- The device registry brought up to date with the readings sent since November.
WITH firsts AS (
    SELECT * FROM silver_readings
    QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY ingest_time) = 1
), counted AS (
    SELECT * FROM firsts WHERE kafka_timestamp >= TIMESTAMPTZ '2026-11-01 00:00:00+00' AND device_id <> ''
), places AS (
    SELECT device_id, building, floor FROM counted GROUP BY device_id, building, floor
    QUALIFY row_number() OVER (PARTITION BY device_id
        ORDER BY floor IS NULL, count(*) DESC, max((kafka_timestamp, topic, "partition", "offset")) DESC) = 1
), kinds AS (
    SELECT device_id, type FROM counted GROUP BY device_id, type
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY count(*) DESC, max((kafka_timestamp, topic, "partition", "offset")) DESC) = 1
), joined AS (
    SELECT coalesce(r.device_id, p.device_id) AS device_id, r.building AS old_building, r.floor AS old_floor, r.type AS old_type, r.installed_at,
           p.building AS new_building, p.floor AS new_floor, k.type AS new_type,
           CASE WHEN r.device_id IS NULL THEN 'added' WHEN p.device_id IS NULL THEN 'silent'
                WHEN lower(trim(nfc_normalize(p.building))) IS DISTINCT FROM lower(trim(nfc_normalize(r.building)))
                    OR (p.floor IS NOT NULL AND p.floor IS DISTINCT FROM r.floor) THEN 'moved'
                ELSE 'kept' END AS change
    FROM device_registry r FULL JOIN places p ON r.device_id = p.device_id LEFT JOIN kinds k ON k.device_id = p.device_id
)
SELECT device_id, CASE WHEN change IN ('added', 'moved') THEN new_building ELSE old_building END AS building,
       CASE WHEN change IN ('added', 'moved') THEN new_floor ELSE old_floor END AS floor,
       CASE WHEN change = 'added' THEN new_type ELSE old_type END AS type, installed_at, change
FROM joined
