WITH {features}
SELECT feed, poll_seq, fetched_at_ms, position,
       CASE WHEN kind = 'object' AND json_type(e, '$.id') = 'VARCHAR' THEN json_extract_string(e, '$.id') END AS feature_id,
       kind
FROM fe
