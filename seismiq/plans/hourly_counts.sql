WITH {slice}
SELECT to_timestamp(floor(timestamp / 3600000.0) * 3600) AS hour, count(*) AS count
FROM s WHERE timestamp IS NOT NULL
GROUP BY 1
