WITH {records}
SELECT id, min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen, count(*) AS records
FROM r WHERE id IS NOT NULL AND id <> '' GROUP BY id
