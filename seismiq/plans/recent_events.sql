WITH {slice}
SELECT CAST(row_number() OVER (ORDER BY timestamp DESC NULLS FIRST, id ASC) AS INTEGER) AS rank,
       id, magnitude, place, timestamp, longitude, latitude, depth,
       magnitude_category, depth_category, event_datetime, created_at
FROM s
