WITH {records}
SELECT count(*) AS records, count(DISTINCT CASE WHEN id <> '' THEN id END) AS events,
       avg(CASE WHEN NOT isnan(magnitude) THEN magnitude END) AS avg_magnitude,
       max(CASE WHEN NOT isnan(magnitude) THEN magnitude END) AS max_magnitude
FROM r
