WITH {records}
SELECT event_key, count(*) AS approx_records
FROM r WHERE event_key IS NOT NULL
GROUP BY event_key ORDER BY approx_records DESC, event_key ASC LIMIT 20
