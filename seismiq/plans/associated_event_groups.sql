WITH RECURSIVE listed AS (
    SELECT id AS src, unnest(list_filter(string_split(coalesce(ids, ''), ','), lambda x: x <> '')) AS dst
    FROM stored_quakes
), edges AS (
    SELECT src AS a, dst AS b FROM listed UNION SELECT dst, src FROM listed
    UNION SELECT id, id FROM stored_quakes
), reach(node, other) AS (
    SELECT a, b FROM edges
    UNION
    SELECT reach.node, edges.b FROM reach JOIN edges ON edges.a = reach.other
), label AS (
    SELECT node, min(other) AS group_id FROM reach GROUP BY node
)
SELECT q.id, l.group_id,
       (SELECT count(*) FROM stored_quakes s JOIN label l2 ON l2.node = s.id WHERE l2.group_id = l.group_id) AS group_size
FROM stored_quakes q JOIN label l ON l.node = q.id
