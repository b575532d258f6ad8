WITH d AS (
    SELECT CAST(to_timestamp(floor(timestamp / 86400000.0) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
           id, magnitude, place, depth
    FROM stored_quakes
    WHERE timestamp IS NOT NULL AND magnitude IS NOT NULL AND NOT isnan(magnitude)
), r AS (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY magnitude DESC, id ASC) AS rank FROM d
)
SELECT day, CAST(rank AS INTEGER) AS rank, id, magnitude, place, depth FROM r WHERE rank <= 10
