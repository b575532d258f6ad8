WITH {records},
t AS (
    SELECT *, list_filter([
        CASE WHEN id IS NULL OR id = '' THEN 'null_id' END,
        CASE WHEN length(rtrim(id, ' ')) > 255 THEN 'too_long:id' END,
        CASE WHEN length(rtrim(mag_type, ' ')) > 10 THEN 'too_long:mag_type' END,
        CASE WHEN length(rtrim(net, ' ')) > 10 THEN 'too_long:net' END,
        CASE WHEN length(rtrim(updated, ' ')) > 50 THEN 'too_long:updated' END,
        CASE WHEN length(rtrim(tz, ' ')) > 10 THEN 'too_long:tz' END,
        CASE WHEN length(rtrim(alert, ' ')) > 20 THEN 'too_long:alert' END,
        CASE WHEN length(rtrim(status, ' ')) > 20 THEN 'too_long:status' END,
        CASE WHEN length(rtrim(event_type, ' ')) > 50 THEN 'too_long:event_type' END], lambda x: x IS NOT NULL) AS reasons
    FROM r
)
SELECT "partition", "offset", event_key, id, reasons FROM t WHERE len(reasons) > 0
