WITH {records}
SELECT to_timestamp(floor(timestamp / 3600000.0) * 3600) AS hour, count(DISTINCT id) AS events, count(*) AS records
FROM r WHERE id IS NOT NULL AND id <> '' AND timestamp IS NOT NULL GROUP BY 1
