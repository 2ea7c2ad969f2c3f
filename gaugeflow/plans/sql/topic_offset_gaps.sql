-- Maximal runs of absent offsets between present ones, per topic partition.
WITH present AS (
    SELECT DISTINCT topic, "partition", "offset" FROM sensor_messages
),
nexts AS (
    SELECT topic, "partition", "offset",
           lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS next_offset
    FROM present
)
SELECT topic, "partition", "offset" + 1 AS gap_start, next_offset - 1 AS gap_end,
       next_offset - "offset" - 1 AS missing
FROM nexts
WHERE next_offset > "offset" + 1
