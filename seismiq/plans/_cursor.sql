-- Per-feed cursor: the end time of the latest earlier poll that fetched at
-- least one feature; `kept` marks the accepted features the cursor keeps.
cur AS (
    SELECT feed, poll_seq,
           last_value(CASE WHEN coalesce(len(fl), 0) > 0 THEN fetched_at_ms END IGNORE NULLS)
               OVER (PARTITION BY feed ORDER BY poll_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cursor_ms
    FROM arr
), kept AS (
    SELECT flat.*, cur.cursor_ms,
           cur.cursor_ms IS NULL OR (flat.timestamp IS NOT NULL AND flat.timestamp >= cur.cursor_ms) AS is_kept
    FROM flat JOIN cur ON cur.feed = flat.feed AND cur.poll_seq = flat.poll_seq
)
