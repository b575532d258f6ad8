WITH {features}, {cursor},
o AS (
    SELECT *, row_number() OVER (PARTITION BY feed, id ORDER BY poll_seq, position) AS rn,
           count(*) OVER (PARTITION BY feed, id) AS appearances,
           count(*) FILTER (WHERE is_kept) OVER (PARTITION BY feed, id) AS kept_n
    FROM kept WHERE id <> ''
)
SELECT feed, id, poll_seq AS first_poll_seq, position AS first_position, timestamp, appearances
FROM o WHERE rn = 1 AND kept_n = 0
