-- Per top-level field and JSON type of the topic's payloads: the records, and when
-- the first and the last of them were delivered.  Declared fields that a payload
-- lacks count as absent.
WITH objects AS (
    SELECT DISTINCT ON (topic, "partition", "offset") decode(value) AS v, "timestamp" AS seen
    FROM quake_messages
    WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
), declared(field) AS (
    VALUES ('id'), ('magnitude'), ('place'), ('timestamp'), ('longitude'), ('latitude'), ('depth'),
           ('mag_type'), ('nst'), ('gap'), ('dmin'), ('rms'), ('net'), ('updated'), ('tz'), ('url'),
           ('detail'), ('felt'), ('cdi'), ('mmi'), ('alert'), ('status'), ('tsunami'), ('sig'),
           ('ids'), ('sources'), ('types'), ('event_type')
), present AS (
    SELECT v, seen, unnest(list_distinct(json_keys(v))) AS field
    FROM objects
), typed AS (
    SELECT field, seen,
           CASE json_type(v, '$."' || field || '"')
               WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
               WHEN 'DOUBLE' THEN 'number' ELSE lower(json_type(v, '$."' || field || '"')) END AS json_type
    FROM present
    UNION ALL
    SELECT field, seen, 'absent'
    FROM objects, declared
    WHERE NOT list_contains(json_keys(v), field)
)
SELECT field, json_type, field IN (FROM declared) AS declared, count(*) AS records, min(seen) AS first_seen, max(seen) AS last_seen
FROM typed
GROUP BY field, json_type
