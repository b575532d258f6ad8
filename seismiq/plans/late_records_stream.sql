WITH {records}
SELECT to_timestamp(floor(epoch_ms(kafka_timestamp) / 3600000.0) * 3600) AS hour, count(*) AS records,
       count(*) FILTER (WHERE timestamp IS NOT NULL AND epoch_ms(kafka_timestamp) - timestamp > 3600000) AS late_1h,
       count(*) FILTER (WHERE timestamp IS NOT NULL AND epoch_ms(kafka_timestamp) - timestamp > 86400000) AS late_1d
FROM r GROUP BY 1
