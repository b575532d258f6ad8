WITH e AS (
    SELECT id, timestamp, latitude, longitude, ids FROM stored_quakes
    WHERE timestamp IS NOT NULL AND timestamp <> 0
      AND longitude IS NOT NULL AND NOT isnan(longitude) AND latitude IS NOT NULL AND NOT isnan(latitude)
)
SELECT a.id AS id_a, b.id AS id_b, b.timestamp - a.timestamp AS dt_ms,
       list_contains(string_split(coalesce(a.ids, ''), ','), b.id)
       OR list_contains(string_split(coalesce(b.ids, ''), ','), a.id) AS linked
FROM e a JOIN e b
  ON a.id < b.id AND abs(b.timestamp - a.timestamp) <= 2000
 AND abs(b.latitude - a.latitude) <= 0.1 AND abs(b.longitude - a.longitude) <= 0.1
