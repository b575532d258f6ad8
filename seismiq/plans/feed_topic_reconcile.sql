WITH {features}, {records},
ids AS (
    SELECT id, 1 AS src FROM flat
    UNION ALL SELECT id, 2 FROM r
    UNION ALL SELECT id, 3 FROM stored_quakes
)
SELECT id, bool_or(src = 1) AS in_feed, bool_or(src = 2) AS in_topic, bool_or(src = 3) AS in_store
FROM ids WHERE id IS NOT NULL AND id <> '' GROUP BY id
