WITH h AS (
    SELECT net, CAST(floor(timestamp / 3600000.0) AS BIGINT) AS h, count(*) AS events
    FROM stored_quakes WHERE timestamp IS NOT NULL GROUP BY 1, 2
), w AS (
    SELECT a.net, a.h, a.events,
           coalesce(sum(b.events), 0) / 168.0 AS baseline_mean,
           coalesce(sum(b.events * b.events), 0) / 168.0 AS q
    FROM h a LEFT JOIN h b
      ON b.net IS NOT DISTINCT FROM a.net AND b.h BETWEEN a.h - 168 AND a.h - 1
    GROUP BY a.net, a.h, a.events
)
SELECT net, to_timestamp(h * 3600) AS hour, events, baseline_mean,
       sqrt(greatest(q - baseline_mean * baseline_mean, 0)) AS baseline_sd,
       events >= 5 AND events > baseline_mean + 3 * sqrt(greatest(q - baseline_mean * baseline_mean, 0)) AS flagged
FROM w
