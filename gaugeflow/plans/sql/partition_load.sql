-- Message load and key skew per topic partition.
WITH per_key AS (
    SELECT topic, "partition", key, count(*) AS n FROM sensor_messages GROUP BY topic, "partition", key
),
summary AS (
    SELECT topic, "partition", CAST(sum(n) AS BIGINT) AS messages,
           CAST(COALESCE(sum(n) FILTER (WHERE key IS NULL), 0) AS BIGINT) AS null_keys,
           count(key) AS distinct_keys
    FROM per_key GROUP BY topic, "partition"
),
ranked AS (
    SELECT topic, "partition", key, n,
           row_number() OVER (PARTITION BY topic, "partition" ORDER BY n DESC, key ASC) AS _rn
    FROM per_key WHERE key IS NOT NULL
)
SELECT s.topic, s."partition", s.messages, s.null_keys, s.distinct_keys,
       r.key AS top_key, COALESCE(r.n, 0) AS top_key_messages,
       COALESCE(r.n, 0) / s.messages AS top_key_share
FROM summary s LEFT JOIN ranked r ON r.topic = s.topic AND r."partition" = s."partition" AND r._rn = 1
