-- Every candidate revision of an event, stored or delivered; the newest has rn = 1.
cand AS (
    SELECT id, magnitude, place, timestamp, longitude, latitude, depth, mag_type, nst, gap, dmin, rms, net, updated, tz, url, detail, felt, cdi, mmi, alert, status, tsunami, sig, ids, sources, types, event_type, 1 AS is_stored, NULL::TIMESTAMPTZ AS kafka_timestamp, NULL::INTEGER AS "partition", NULL::BIGINT AS "offset"
    FROM stored_quakes
    UNION ALL
    SELECT id, magnitude, place, timestamp, longitude, latitude, depth, mag_type, nst, gap, dmin, rms, net, updated, tz, url, detail, felt, cdi, mmi, alert, status, tsunami, sig, ids, sources, types, event_type, 0, kafka_timestamp, "partition", "offset" FROM r WHERE NOT (id IS NULL OR id = '' OR coalesce(length(rtrim(id, ' ')) > 255, false) OR coalesce(length(rtrim(mag_type, ' ')) > 10, false)
              OR coalesce(length(rtrim(net, ' ')) > 10, false) OR coalesce(length(rtrim(updated, ' ')) > 50, false) OR coalesce(length(rtrim(tz, ' ')) > 10, false)
              OR coalesce(length(rtrim(alert, ' ')) > 20, false) OR coalesce(length(rtrim(status, ' ')) > 20, false)
              OR coalesce(length(rtrim(event_type, ' ')) > 50, false))
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY TRY_CAST(updated AS BIGINT) IS NOT NULL DESC,
                                 TRY_CAST(updated AS BIGINT) DESC, is_stored DESC, kafka_timestamp DESC NULLS LAST,
                                 "partition" DESC NULLS LAST, "offset" DESC NULLS LAST) AS rn
    FROM cand
)
