WITH ev AS (
    SELECT id, magnitude, timestamp, latitude, longitude FROM stored_quakes
    WHERE timestamp IS NOT NULL AND timestamp <> 0
      AND magnitude IS NOT NULL AND NOT isnan(magnitude)
      AND latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)
), main AS (
    SELECT *, pow(10.0, 0.1238 * magnitude + 0.983) AS window_km,
           CASE WHEN magnitude >= 6.5 THEN pow(10.0, 0.032 * magnitude + 2.7389)
                ELSE pow(10.0, 0.5409 * magnitude - 0.547) END AS window_days
    FROM ev WHERE magnitude >= 5.0
), hits AS (
    SELECT m.id, e.magnitude AS m2
    FROM main m JOIN ev e
      ON e.timestamp > m.timestamp
     AND e.timestamp <= m.timestamp + CAST(floor(m.window_days * 86400000) AS BIGINT)
     AND e.magnitude < m.magnitude
     AND 2 * 6371.0 * asin(least(sqrt(pow(sin(radians(e.latitude - m.latitude) / 2), 2)
             + cos(radians(m.latitude)) * cos(radians(e.latitude)) * pow(sin(radians(e.longitude - m.longitude) / 2), 2)), 1.0))
         <= m.window_km
)
SELECT m.id, m.magnitude, m.timestamp, m.window_km, m.window_days,
       count(h.m2) AS aftershocks, max(h.m2) AS max_aftershock_magnitude
FROM main m LEFT JOIN hits h ON h.id = m.id
GROUP BY m.id, m.magnitude, m.timestamp, m.window_km, m.window_days
