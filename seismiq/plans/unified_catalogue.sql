-- One row per quake: newest revisions, deleted reports removed, reports that
-- list each other's ids merged under the preferred one.
WITH RECURSIVE {records},
{revisions},
reports AS (
    SELECT * FROM ranked WHERE rn = 1 AND status IS DISTINCT FROM 'deleted'
), listed AS (
    SELECT id AS src, unnest(list_filter(string_split(coalesce(ids, ''), ','), lambda x: x <> '')) AS dst FROM reports
), edges AS (
    SELECT src AS a, dst AS b FROM listed UNION SELECT dst, src FROM listed UNION SELECT id, id FROM reports
), reach(node, other) AS (
    SELECT a, b FROM edges
    UNION
    SELECT reach.node, edges.b FROM reach JOIN edges ON edges.a = reach.other
), label AS (
    SELECT node, min(other) AS group_id FROM reach GROUP BY node
), placed AS (
    SELECT reports.*, group_id, row_number() OVER (PARTITION BY group_id ORDER BY coalesce(status = 'reviewed', false) DESC,
                                                   TRY_CAST(updated AS BIGINT) DESC NULLS LAST, id) AS choice
    FROM reports JOIN label ON node = id
)
SELECT id, magnitude, place, timestamp, longitude, latitude, depth, mag_type, net, updated, alert, status, event_type,
       (SELECT list(p.id ORDER BY p.id) FROM placed p WHERE p.group_id = placed.group_id) AS report_ids
FROM placed WHERE choice = 1
