SELECT CASE WHEN isnan(magnitude) THEN 'Great' WHEN magnitude < 2 THEN 'Micro' WHEN magnitude < 4 THEN 'Minor'
            WHEN magnitude < 5 THEN 'Light' WHEN magnitude < 6 THEN 'Moderate'
            WHEN magnitude < 7 THEN 'Strong' WHEN magnitude < 8 THEN 'Major'
            ELSE 'Great' END AS magnitude_category,
       CASE WHEN isnan(depth) THEN 'Deep' WHEN depth < 70 THEN 'Shallow' WHEN depth < 300 THEN 'Intermediate'
            ELSE 'Deep' END AS depth_category,
       count(*) AS events,
       avg(CASE WHEN NOT isnan(magnitude) THEN magnitude END) AS avg_magnitude
FROM stored_quakes
GROUP BY 1, 2
