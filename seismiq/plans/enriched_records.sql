-- The consumer's enrichment of every distinct topic record, all columns but
-- the processing time.
WITH {records}
SELECT "partition", "offset", event_key, id, magnitude, place, timestamp, longitude, latitude, depth, mag_type, nst, gap, dmin, rms, net, updated, tz, url, detail, felt, cdi, mmi, alert, status, tsunami, sig, ids, sources, types, event_type, kafka_timestamp, to_timestamp(trunc(timestamp / 1000.0)) AS event_datetime,
       CASE WHEN isnan(magnitude) THEN 'Great' WHEN magnitude < 2 THEN 'Micro' WHEN magnitude < 4 THEN 'Minor'
                WHEN magnitude < 5 THEN 'Light' WHEN magnitude < 6 THEN 'Moderate'
                WHEN magnitude < 7 THEN 'Strong' WHEN magnitude < 8 THEN 'Major' ELSE 'Great' END AS magnitude_category,
           CASE WHEN isnan(depth) THEN 'Deep' WHEN depth < 70 THEN 'Shallow' WHEN depth < 300 THEN 'Intermediate'
                ELSE 'Deep' END AS depth_category
FROM r
