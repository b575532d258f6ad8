WITH {records},
x AS (SELECT *, TRY_CAST(updated AS BIGINT) AS rev FROM r WHERE id <> '' AND TRY_CAST(updated AS BIGINT) IS NOT NULL),
known AS (
    SELECT *, max(rev) OVER (PARTITION BY id ORDER BY kafka_timestamp, rev DESC, "partition", "offset"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best
    FROM x
)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, kafka_timestamp AS valid_from, lead(kafka_timestamp) OVER w AS valid_to,
       magnitude, place, timestamp, longitude, latitude, depth, mag_type, nst, gap, dmin, rms, net, updated, tz, url, detail, felt, cdi, mmi, alert, status, tsunami, sig, ids, sources, types, event_type
FROM known WHERE best IS NULL OR rev > best
WINDOW w AS (PARTITION BY id ORDER BY kafka_timestamp)
