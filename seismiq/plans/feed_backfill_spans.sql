WITH {features},
good AS (
    SELECT feed, fetched_at_ms AS from_ms, lead(fetched_at_ms) OVER (PARTITION BY feed ORDER BY fetched_at_ms) AS next_ms
    FROM arr WHERE fl IS NOT NULL
), spans AS (
    SELECT feed, from_ms, next_ms, next_ms - window_hours * 3600000 AS to_ms FROM good JOIN feeds USING (feed)
)
SELECT feed, from_ms, to_ms, to_ms - from_ms AS length_ms,
       (SELECT count(*) FROM arr a WHERE a.feed = spans.feed AND a.fl IS NULL AND a.fetched_at_ms BETWEEN from_ms AND next_ms) AS failed_polls
FROM spans WHERE to_ms > from_ms
