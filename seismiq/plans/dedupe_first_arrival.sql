WITH {records},
o AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY kafka_timestamp, "partition", "offset") AS rn,
           count(*) OVER (PARTITION BY id) AS copies
    FROM r WHERE id IS NOT NULL AND id <> ''
)
SELECT id, "partition", "offset", kafka_timestamp, magnitude, timestamp, updated, copies FROM o WHERE rn = 1
