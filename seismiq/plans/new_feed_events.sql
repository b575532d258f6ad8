-- Rows the feed-to-table job appends: per valid id of the accepted features
-- the first arrival (fetch time, feed, poll, position), for ids not stored
-- yet; all columns but the insert time.
WITH {features},
valid AS (SELECT * FROM flat WHERE NOT (id IS NULL OR id = '' OR coalesce(length(rtrim(id, ' ')) > 255, false) OR coalesce(length(rtrim(mag_type, ' ')) > 10, false)
              OR coalesce(length(rtrim(net, ' ')) > 10, false) OR coalesce(length(rtrim(updated, ' ')) > 50, false) OR coalesce(length(rtrim(tz, ' ')) > 10, false)
              OR coalesce(length(rtrim(alert, ' ')) > 20, false) OR coalesce(length(rtrim(status, ' ')) > 20, false)
              OR coalesce(length(rtrim(event_type, ' ')) > 50, false))),
firsts AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at_ms, feed, poll_seq, position) AS rn FROM valid
)
SELECT id, magnitude, place, timestamp, longitude, latitude, depth, mag_type, nst, gap, dmin, rms, net, updated, tz, url, detail, felt, cdi, mmi, alert, status, tsunami, sig, ids, sources, types, event_type, to_timestamp(trunc(timestamp / 1000.0)) AS event_datetime,
       CASE WHEN isnan(magnitude) THEN 'Great' WHEN magnitude < 2 THEN 'Micro' WHEN magnitude < 4 THEN 'Minor'
                WHEN magnitude < 5 THEN 'Light' WHEN magnitude < 6 THEN 'Moderate'
                WHEN magnitude < 7 THEN 'Strong' WHEN magnitude < 8 THEN 'Major' ELSE 'Great' END AS magnitude_category,
           CASE WHEN isnan(depth) THEN 'Deep' WHEN depth < 70 THEN 'Shallow' WHEN depth < 300 THEN 'Intermediate'
                ELSE 'Deep' END AS depth_category
FROM firsts WHERE rn = 1 AND id NOT IN (SELECT id FROM stored_quakes)
