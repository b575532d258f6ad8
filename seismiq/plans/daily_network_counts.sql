SELECT CAST(to_timestamp(floor(timestamp / 86400000.0) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
       net,
       count(*) AS events,
       avg(CASE WHEN NOT isnan(magnitude) THEN magnitude END) AS avg_magnitude,
       max(CASE WHEN NOT isnan(magnitude) THEN magnitude END) AS max_magnitude,
       count(*) FILTER (WHERE magnitude >= 2.5 AND NOT isnan(magnitude)) AS m25_events
FROM stored_quakes
WHERE timestamp IS NOT NULL
GROUP BY 1, 2
