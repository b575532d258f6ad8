WITH h AS (
    SELECT CAST(floor(timestamp / 3600000.0) AS BIGINT) AS h, count(*) AS n
    FROM stored_quakes WHERE timestamp IS NOT NULL GROUP BY 1
)
SELECT to_timestamp(a.h * 3600) AS hour, any_value(a.n) AS events,
       sum(b.n) AS trailing_24h, sum(b.n) / 24.0 AS mean_24h
FROM h a JOIN h b ON b.h BETWEEN a.h - 23 AND a.h
GROUP BY a.h
