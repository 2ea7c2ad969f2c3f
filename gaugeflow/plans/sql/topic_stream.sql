-- Every topic record with its seven envelope columns unchanged.
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM sensor_messages
