WITH {features},
o AS (
    SELECT *, row_number() OVER (PARTITION BY feed, id ORDER BY fetched_at_ms, poll_seq, position) AS rn
    FROM flat WHERE id <> '' AND timestamp IS NOT NULL AND timestamp <> 0
), l AS (SELECT feed, id, fetched_at_ms - timestamp AS lag_ms FROM o WHERE rn = 1)
SELECT feed, count(*) AS events, avg(lag_ms) / 1000 AS avg_lag_s, max(lag_ms) / 1000 AS max_lag_s,
       count(*) FILTER (WHERE lag_ms > 3600000) AS late_events
FROM l GROUP BY feed
