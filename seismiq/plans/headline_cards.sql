WITH w AS (
    SELECT h.hours, CASE WHEN NOT isnan(s.magnitude) THEN s.magnitude END AS m, s.id
    FROM (VALUES (1), (6), (24), (168)) h(hours)
    LEFT JOIN stored_quakes s
      ON s.created_at >= (SELECT max(created_at) FROM stored_quakes) - h.hours * INTERVAL 1 HOUR
)
SELECT CAST(hours AS INTEGER) AS hours, CAST(count(id) AS VARCHAR) AS total_text,
       printf('%.2f', avg(m)) AS average_text, printf('%.2f', max(m)) AS maximum_text
FROM w GROUP BY hours
