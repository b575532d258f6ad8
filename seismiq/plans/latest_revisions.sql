-- The merge of topic records into stored_quakes: per id the candidate with
-- the greatest integer revision (stored row first on ties, then the latest
-- record); all columns but the insert time.
WITH {records},
{revisions}
SELECT id, magnitude, place, timestamp, longitude, latitude, depth, mag_type, nst, gap, dmin, rms, net, updated, tz, url, detail, felt, cdi, mmi, alert, status, tsunami, sig, ids, sources, types, event_type FROM ranked WHERE rn = 1
