WITH {features},
o AS (
    SELECT *, row_number() OVER (PARTITION BY feed, id ORDER BY poll_seq DESC, position ASC) AS rn FROM flat WHERE id <> ''
)
SELECT feed, id, min(poll_seq) AS first_poll_seq, max(poll_seq) AS last_poll_seq,
       count(DISTINCT poll_seq) AS polls, count(DISTINCT updated) AS versions,
       any_value(magnitude) FILTER (WHERE rn = 1) AS last_magnitude
FROM o GROUP BY feed, id
