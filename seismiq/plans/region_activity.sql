SELECT coalesce(lower(trim(regexp_replace(regexp_extract(place, '[^,]*$'), '[\s\p{Z}]+', ' ', 'g'))), '') AS region,
       count(*) AS events, max(magnitude) FILTER (WHERE NOT isnan(magnitude)) AS max_magnitude,
       CAST(sum(coalesce(felt, 0)) AS BIGINT) AS felt_reports, max(timestamp) AS last_event_ms
FROM stored_quakes GROUP BY 1
