WITH {records},
f AS (SELECT id, min(kafka_timestamp) AS first_seen FROM r WHERE id IS NOT NULL GROUP BY id)
SELECT s.id, s.timestamp, f.first_seen, s.created_at,
       CASE WHEN s.timestamp IS NOT NULL AND s.timestamp <> 0 AND f.first_seen IS NOT NULL
            THEN (epoch_us(f.first_seen) - s.timestamp * 1000) / 1e6 END AS to_topic_s,
       CASE WHEN s.timestamp IS NOT NULL AND s.timestamp <> 0 AND s.created_at IS NOT NULL
            THEN (epoch_us(s.created_at) - s.timestamp * 1000) / 1e6 END AS to_store_s
FROM stored_quakes s LEFT JOIN f ON f.id = s.id
