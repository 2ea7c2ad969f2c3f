-- Bronze readings per exact (type, unit), with the non-NaN value span.
SELECT type, unit, count(*) AS readings, count(DISTINCT device_id) AS devices,
       min(value) FILTER (WHERE NOT (isnan(value) OR CAST(value AS VARCHAR) ILIKE '%nan')) AS min_value,
       max(value) FILTER (WHERE NOT (isnan(value) OR CAST(value AS VARCHAR) ILIKE '%nan')) AS max_value
FROM bronze_readings
GROUP BY type, unit
