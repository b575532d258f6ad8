SELECT * FROM stored_quakes
WHERE magnitude BETWEEN 2.0 AND 4.0 AND NOT isnan(magnitude)
  AND longitude BETWEEN -125 AND -114 AND NOT isnan(longitude)
  AND latitude BETWEEN 32 AND 42 AND NOT isnan(latitude)
