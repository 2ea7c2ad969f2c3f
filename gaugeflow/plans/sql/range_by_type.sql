-- Raw readings that pass their type's inclusive range rule; unruled types pass.
SELECT "timestamp", device_id, building, floor, type, value, unit
FROM raw_readings
WHERE CASE type
           WHEN 'temperature' THEN COALESCE(NOT (isnan(value) OR CAST(value AS VARCHAR) ILIKE '%nan') AND value >= -40 AND value <= 120, FALSE)
           WHEN 'humidity' THEN COALESCE(NOT (isnan(value) OR CAST(value AS VARCHAR) ILIKE '%nan') AND value >= 0 AND value <= 100, FALSE)
           WHEN 'co2' THEN COALESCE(NOT (isnan(value) OR CAST(value AS VARCHAR) ILIKE '%nan') AND value >= 0 AND value <= 10000, FALSE)
           ELSE TRUE
       END
