-- Per table and UTC hour of ingest: batches, rows, newest event time and freshness in seconds.
WITH tagged AS (
    SELECT 'bronze' AS "table", ingest_time, event_time FROM bronze_readings
    UNION ALL
    SELECT 'silver' AS "table", ingest_time, event_time FROM silver_readings
)
SELECT "table",
       to_timestamp(CAST(floor(epoch_us(ingest_time) / 3600000000) AS BIGINT) * 3600) AS ingest_hour,
       count(DISTINCT ingest_time) AS batches, count(*) AS "rows", max(event_time) FILTER (event_time <= ingest_time) AS newest_event_time,
       (epoch_us(max(ingest_time)) - epoch_us(max(event_time) FILTER (event_time <= ingest_time))) / 1000000.0 AS freshness_s
FROM tagged
GROUP BY "table", to_timestamp(CAST(floor(epoch_us(ingest_time) / 3600000000) AS BIGINT) * 3600)
