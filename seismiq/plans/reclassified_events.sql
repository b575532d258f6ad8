WITH {records},
x AS (
    SELECT id, magnitude, TRY_CAST(updated AS BIGINT) AS rev, kafka_timestamp, "partition", "offset",
           CASE WHEN isnan(magnitude) THEN 'Great' WHEN magnitude < 2 THEN 'Micro' WHEN magnitude < 4 THEN 'Minor'
                WHEN magnitude < 5 THEN 'Light' WHEN magnitude < 6 THEN 'Moderate'
                WHEN magnitude < 7 THEN 'Strong' WHEN magnitude < 8 THEN 'Major' ELSE 'Great' END AS cat
    FROM r WHERE id IS NOT NULL AND id <> ''
), y AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY rev, kafka_timestamp, "partition", "offset") AS up,
              row_number() OVER (PARTITION BY id ORDER BY rev DESC, kafka_timestamp DESC, "partition" DESC, "offset" DESC) AS down
    FROM x WHERE rev IS NOT NULL
), f AS (
    SELECT id, any_value(magnitude) FILTER (WHERE up = 1) AS first_magnitude,
           any_value(magnitude) FILTER (WHERE down = 1) AS last_magnitude,
           any_value(cat) FILTER (WHERE up = 1) AS first_category,
           any_value(cat) FILTER (WHERE down = 1) AS last_category
    FROM y GROUP BY id
)
SELECT * FROM f WHERE first_category <> last_category
