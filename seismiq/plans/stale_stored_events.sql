WITH {records},
x AS (
    SELECT *, TRY_CAST(updated AS BIGINT) AS rev,
           row_number() OVER (PARTITION BY id ORDER BY TRY_CAST(updated AS BIGINT) IS NOT NULL DESC,
                              TRY_CAST(updated AS BIGINT) DESC, kafka_timestamp DESC,
                              "partition" DESC, "offset" DESC) AS rn
    FROM r WHERE id IS NOT NULL AND id <> ''
)
SELECT s.id, TRY_CAST(s.updated AS BIGINT) AS stored_updated, x.rev AS latest_updated,
       s.magnitude AS stored_magnitude, x.magnitude AS latest_magnitude, x.status AS latest_status
FROM stored_quakes s JOIN x ON x.id = s.id AND x.rn = 1
WHERE TRY_CAST(s.updated AS BIGINT) IS NULL OR x.rev > TRY_CAST(s.updated AS BIGINT)
