-- Topic records with key and body as UTF-8 text (valid UTF-8 only).
SELECT CAST(decode(key) AS VARCHAR) AS kafka_key, CAST(decode(value) AS VARCHAR) AS raw_json,
       topic, "partition", "offset", "timestamp" AS kafka_timestamp
FROM sensor_messages
