WITH {records},
s AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY kafka_timestamp, "partition", "offset") AS rn,
           count(*) OVER (PARTITION BY id) AS severe_records
    FROM r
    WHERE id IS NOT NULL AND id <> ''
      AND coalesce((magnitude >= 6.0 AND NOT isnan(magnitude)) OR tsunami = 1 OR alert IN ('orange', 'red'), false)
)
SELECT id, kafka_timestamp AS first_severe, magnitude, alert, tsunami, severe_records FROM s WHERE rn = 1
