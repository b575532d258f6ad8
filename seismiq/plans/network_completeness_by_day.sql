WITH m AS (
    SELECT CAST(make_timestamp(timestamp * 1000) AS DATE) AS day, net, floor(magnitude * 10 + 0.5) AS bin
    FROM stored_quakes
    WHERE timestamp BETWEEN -62135596800000 AND 253402300799999 AND isfinite(magnitude)
), bins AS (SELECT day, net, bin, count(*) AS n FROM m GROUP BY ALL),
mc AS (SELECT DISTINCT ON (day, net) day, net, bin AS mc FROM bins ORDER BY day, net, n DESC, bin)
SELECT m.day, m.net, count(*) AS events, mc / 10 AS completeness, count(*) FILTER (WHERE bin >= mc) AS events_above,
       CASE WHEN max(bin) > mc THEN log10(exp(1)) / (avg(bin / 10) FILTER (WHERE bin >= mc) - (mc / 10 - 0.05)) END AS b_value
FROM m JOIN mc ON m.day = mc.day AND m.net IS NOT DISTINCT FROM mc.net
GROUP BY m.day, m.net, mc
