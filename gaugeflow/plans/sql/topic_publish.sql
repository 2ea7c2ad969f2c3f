-- Stored records' key and value bytes as frames for the readings topic.
SELECT key, value, 'sensor_readings' AS topic FROM sensor_messages
