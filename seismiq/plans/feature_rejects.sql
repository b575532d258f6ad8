WITH {features}
SELECT feed, poll_seq, position, reason,
       CASE WHEN kind = 'object' AND json_type(e, '$.id') IS NOT NULL THEN CAST(json_extract(e, '$.id') AS VARCHAR) END AS id
FROM fe WHERE reason IS NOT NULL
