WITH per_bin AS (
    SELECT net, floor(round(magnitude / 0.1, 6) + 0.5) * 0.1 AS bin, count(*) AS n
    FROM stored_quakes WHERE magnitude IS NOT NULL AND NOT isnan(magnitude) GROUP BY ALL
), mc AS (
    SELECT net, arg_max(bin, (n, -bin)) AS mc FROM per_bin GROUP BY net
), agg AS (
    SELECT p.net, mc.mc, sum(n)::BIGINT AS events, sum(bin * n) / sum(n) AS mean_magnitude
    FROM per_bin p JOIN mc ON p.net IS NOT DISTINCT FROM mc.net
    WHERE p.bin >= mc.mc - 1e-9
    GROUP BY p.net, mc.mc
)
SELECT net, round(mc, 6) AS mc, events, mean_magnitude,
       CASE WHEN events >= 2 AND mean_magnitude - mc > 1e-9 THEN log10(1 + 0.1 / (mean_magnitude - mc)) / 0.1 END AS b_value,
       CASE WHEN events >= 2 AND mean_magnitude - mc > 1e-9 THEN log10(1 + 0.1 / (mean_magnitude - mc)) / 0.1 / sqrt(events) END AS b_stderr
FROM agg
