WITH o AS (
    SELECT *, lag(requested_at) OVER (PARTITION BY session_id ORDER BY requested_at, request_id) AS prev
    FROM view_requests
), f AS (
    SELECT *, CASE WHEN prev IS NULL OR requested_at - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS start
    FROM o
), v AS (
    SELECT *, sum(start) OVER (PARTITION BY session_id ORDER BY requested_at, request_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit
    FROM f
)
SELECT session_id, min(requested_at) AS visit_start, max(requested_at) AS visit_end,
       count(*) AS requests, count(DISTINCT time_range) AS ranges,
       count(*) FILTER (WHERE time_range IS NULL OR time_range NOT IN (1, 6, 24, 168)) AS invalid
FROM v GROUP BY session_id, visit
