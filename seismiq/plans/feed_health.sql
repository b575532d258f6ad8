WITH {features},
gaps AS (
    SELECT feed, fetched_at_ms - lag(fetched_at_ms) OVER (PARTITION BY feed ORDER BY poll_seq) AS gap FROM arr
), per AS (
    SELECT feed, count(*) AS polls,
           count(*) FILTER (WHERE http_status IS NULL OR http_status <> 200) AS failed,
           count(*) FILTER (WHERE http_status = 200 AND fl IS NULL) AS unusable,
           count(*) FILTER (WHERE len(fl) = 0) AS empty
    FROM arr GROUP BY feed
), rows_per AS (SELECT feed, count(*) AS n FROM feed_snapshots GROUP BY feed),
g AS (SELECT feed, max(gap) AS max_gap_ms FROM gaps GROUP BY feed)
SELECT f.feed, coalesce(per.polls, 0) AS polls, coalesce(per.failed, 0) AS failed,
       coalesce(per.unusable, 0) AS unusable, coalesce(per.empty, 0) AS empty,
       coalesce(rows_per.n - per.polls, 0) AS duplicate_rows, g.max_gap_ms
FROM feeds f
LEFT JOIN per ON per.feed = f.feed
LEFT JOIN rows_per ON rows_per.feed = f.feed
LEFT JOIN g ON g.feed = f.feed
