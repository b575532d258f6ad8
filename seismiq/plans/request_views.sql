SELECT r.request_id, r.session_id, r.time_range,
       r.time_range IN (1, 6, 24, 168) AND r.time_range IS NOT NULL AS valid,
       CASE WHEN r.time_range IN (1, 6, 24, 168) THEN count(q.id) END AS events,
       avg(CASE WHEN NOT isnan(q.magnitude) THEN q.magnitude END) AS avg_magnitude,
       max(CASE WHEN NOT isnan(q.magnitude) THEN q.magnitude END) AS max_magnitude
FROM view_requests r
LEFT JOIN stored_quakes q
  ON r.time_range IN (1, 6, 24, 168)
 AND q.created_at >= r.requested_at - to_hours(CAST(r.time_range AS BIGINT))
 AND q.created_at <= r.requested_at
GROUP BY r.request_id, r.session_id, r.time_range
