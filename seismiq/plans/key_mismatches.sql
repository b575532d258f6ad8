WITH {records}
SELECT "partition", "offset", event_key, id FROM r WHERE event_key IS DISTINCT FROM id
