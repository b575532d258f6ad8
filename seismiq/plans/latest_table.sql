WITH {slice},
top AS (SELECT *, row_number() OVER (ORDER BY timestamp DESC NULLS FIRST, id ASC) AS rank FROM s)
SELECT CAST(rank AS INTEGER) AS rank, place,
       CASE WHEN magnitude IS NULL OR isnan(magnitude) THEN NULL ELSE printf('%.1f', magnitude) END AS magnitude_text,
       CASE WHEN depth IS NULL OR isnan(depth) THEN NULL ELSE printf('%.1f', depth) || ' km' END AS depth_text,
       CASE WHEN timestamp IS NULL THEN 'N/A'
            ELSE strftime(epoch_ms(CAST(floor(timestamp / 1000.0) * 1000 AS BIGINT)), '%Y-%m-%d %H:%M:%S') END AS time_text
FROM top WHERE rank <= 10
