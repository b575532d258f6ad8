WITH {features},
per AS (SELECT feed, poll_seq, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected FROM fe GROUP BY 1, 2)
SELECT a.feed, a.poll_seq, a.fetched_at_ms, a.fetch_ok,
       CAST(coalesce(len(a.fl), 0) AS INTEGER) AS features_fetched,
       CAST(coalesce(per.rejected, 0) AS INTEGER) AS rejected,
       CAST(coalesce(len(a.fl), 0) - coalesce(per.rejected, 0) AS INTEGER) AS events_produced
FROM arr a LEFT JOIN per ON per.feed = a.feed AND per.poll_seq = a.poll_seq
