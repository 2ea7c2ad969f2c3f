-- Silver rows beside the device registry, with flags for a building or floor that disagrees.
SELECT s.topic, s."partition", s."offset", s.ingest_time, s.device_id, s.type, s.value, s.unit, s.event_time, s.building, s.floor,
       r.device_id IS NOT NULL AS registered, r.building AS registry_building, r.floor AS registry_floor, r.installed_at,
       s.building <> r.building AS building_differs, s.floor <> r.floor AS floor_differs
FROM silver_readings s LEFT JOIN device_registry r ON s.device_id = r.device_id
