-- The dashboard slice with default parameters: rows inserted in the 24 hours
-- up to the latest insert time, newest event first (nulls first, ties by id),
-- at most 1000 rows.  Other queries include this text as the CTE `s`.
s AS (
    SELECT q.*,
           CASE WHEN isnan(magnitude) THEN 'Great' WHEN magnitude < 2 THEN 'Micro' WHEN magnitude < 4 THEN 'Minor'
                WHEN magnitude < 5 THEN 'Light' WHEN magnitude < 6 THEN 'Moderate'
                WHEN magnitude < 7 THEN 'Strong' WHEN magnitude < 8 THEN 'Major'
                ELSE 'Great' END AS magnitude_category,
           CASE WHEN isnan(depth) THEN 'Deep' WHEN depth < 70 THEN 'Shallow' WHEN depth < 300 THEN 'Intermediate'
                ELSE 'Deep' END AS depth_category,
           to_timestamp(trunc(q.timestamp / 1000.0)) AS event_datetime
    FROM stored_quakes q
    WHERE q.created_at >= (SELECT max(created_at) FROM stored_quakes) - INTERVAL 24 HOUR
    ORDER BY q.timestamp DESC NULLS FIRST, q.id ASC
    LIMIT 1000
)
