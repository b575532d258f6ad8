SELECT CAST(floor(longitude) AS INTEGER) AS cell_lon, CAST(floor(latitude) AS INTEGER) AS cell_lat,
       count(*) AS events,
       max(CASE WHEN NOT isnan(magnitude) THEN magnitude END) AS max_magnitude
FROM stored_quakes
WHERE longitude IS NOT NULL AND NOT isnan(longitude) AND latitude IS NOT NULL AND NOT isnan(latitude)
GROUP BY 1, 2
