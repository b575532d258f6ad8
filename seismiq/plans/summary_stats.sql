WITH {slice}
SELECT count(*) AS total_events,
       avg(CASE WHEN NOT isnan(magnitude) THEN magnitude END) AS avg_magnitude,
       max(CASE WHEN NOT isnan(magnitude) THEN magnitude END) AS max_magnitude
FROM s
