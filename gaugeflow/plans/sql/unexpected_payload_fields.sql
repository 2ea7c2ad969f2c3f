-- Top-level body fields outside the reading schema, over bodies that are one JSON object.
WITH texts AS (
    SELECT CAST(try(decode(value)) AS VARCHAR) AS body FROM sensor_messages
),
objects AS (
    SELECT list_distinct(json_keys(body)) AS names
    FROM texts
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
),
names AS (
    SELECT unnest(names) AS field_name FROM objects
)
SELECT field_name, count(*) AS messages, count(*) / (SELECT count(*) FROM objects) AS share
FROM names
WHERE field_name NOT IN ('timestamp', 'device_id', 'building', 'floor', 'type', 'value', 'unit')
GROUP BY field_name
