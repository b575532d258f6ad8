WITH {features}
SELECT * EXCLUDE (fetched_at_ms) FROM flat
