WITH {slice},
v AS (SELECT depth AS x FROM s WHERE depth IS NOT NULL AND NOT isnan(depth)),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
binned AS (
    SELECT CAST(CASE WHEN hi = lo THEN 0 ELSE least(floor((x - lo) * 20 / (hi - lo)), 19) END AS INTEGER) AS bin,
           lo, hi
    FROM v, b
)
SELECT bin, any_value(lo) + bin * (any_value(hi) - any_value(lo)) / 20 AS bin_lo,
       any_value(lo) + (bin + 1) * (any_value(hi) - any_value(lo)) / 20 AS bin_hi,
       count(*) AS count
FROM binned GROUP BY bin
