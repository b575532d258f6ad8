WITH {slice},
b AS (SELECT max(CASE WHEN NOT isnan(magnitude) THEN magnitude END) AS mx,
             min(CASE WHEN NOT isnan(magnitude) THEN magnitude END) AS mn FROM s)
SELECT id, latitude, longitude, place AS label, magnitude, depth,
       CASE WHEN magnitude IS NULL OR isnan(magnitude) OR mx IS NULL OR mx <= 0 THEN 0.0
            ELSE 15 * sqrt(greatest(magnitude, 0.0) / mx) END AS marker_size,
       CASE WHEN magnitude IS NULL OR isnan(magnitude) THEN NULL
            WHEN mx = mn THEN 0.0
            ELSE (magnitude - mn) / (mx - mn) END AS color_value
FROM s, b
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
