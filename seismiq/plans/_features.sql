-- Feed snapshots: each (feed, poll_seq) once; a poll yields features when its
-- status is 200 and its body is a JSON object with a `features` array.
-- `fe` has one row per element with its position, JSON kind and reject
-- reason; `flat` has the accepted elements as the 28 event fields (absent key:
-- default; JSON null: null, or 'None' for updated and tz; wrong JSON type:
-- null).  Other queries include this text as common table expressions.
snaps AS (
    SELECT DISTINCT ON (feed, poll_seq) * FROM feed_snapshots
), polls AS (
    SELECT feed, poll_seq, fetched_at_ms, http_status, body,
           CASE WHEN http_status = 200 AND body IS NOT NULL AND json_valid(body)
                THEN json_type(body) = 'OBJECT' ELSE false END AS fetch_ok
    FROM snaps
), arr AS (
    SELECT *, CASE WHEN fetch_ok AND json_type(body, '$.features') = 'ARRAY'
                   THEN CAST(json_extract(body, '$.features') AS JSON[]) END AS fl
    FROM polls
), elems AS (
    SELECT feed, poll_seq, fetched_at_ms, unnest(fl) AS e, CAST(generate_subscripts(fl, 1) - 1 AS INTEGER) AS position
    FROM arr WHERE fl IS NOT NULL
), kinds AS (
    SELECT *, CASE json_type(e) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
                   WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind
    FROM elems
), fe AS (
    SELECT *,
           CASE WHEN kind <> 'object' THEN 'not_object'
                WHEN json_type(e, '$.properties') = 'NULL' THEN 'null_properties'
                WHEN json_type(e, '$.geometry') = 'NULL' THEN 'null_geometry'
                WHEN json_type(e, '$.geometry.coordinates') = 'NULL' THEN 'null_coordinates'
                WHEN json_type(e, '$.id') IS NOT NULL AND json_type(e, '$.id') NOT IN ('VARCHAR', 'NULL')
                     AND NOT (
                         (json_type(e, '$.id') = 'BOOLEAN' AND json_extract_string(e, '$.id') = 'false')
                      OR (json_type(e, '$.id') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract(e, '$.id') AS DOUBLE) = 0)
                      OR (json_type(e, '$.id') = 'ARRAY' AND json_array_length(json_extract(e, '$.id')) = 0)
                      OR (json_type(e, '$.id') = 'OBJECT' AND len(json_keys(json_extract(e, '$.id'))) = 0))
                THEN 'bad_id' END AS reason
    FROM kinds
), flat AS (
    SELECT feed, poll_seq, fetched_at_ms, position,
           CAST(CASE WHEN json_type(e, '$.id') IS NULL THEN '' WHEN json_type(e, '$.id') = 'NULL' THEN NULL ELSE CASE WHEN json_type(e, '$.id') = 'VARCHAR' THEN json_extract_string(e, '$.id') END END AS VARCHAR) AS id,
           CAST(CASE WHEN json_type(e, '$.properties.mag') IS NULL THEN 0.0 WHEN json_type(e, '$.properties.mag') = 'NULL' THEN NULL ELSE CASE WHEN json_type(e, '$.properties.mag') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(e, '$.properties.mag') AS DOUBLE) END END AS DOUBLE) AS magnitude,
           CAST(CASE WHEN json_type(e, '$.properties.place') IS NULL THEN '' WHEN json_type(e, '$.properties.place') = 'NULL' THEN NULL ELSE CASE WHEN json_type(e, '$.properties.place') = 'VARCHAR' THEN json_extract_string(e, '$.properties.place') END END AS VARCHAR) AS place,
           CAST(CASE WHEN json_type(e, '$.properties.time') IS NULL THEN 0 WHEN json_type(e, '$.properties.time') = 'NULL' THEN NULL ELSE CASE WHEN json_type(e, '$.properties.time') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, '$.properties.time') AS BIGINT) END END AS BIGINT) AS timestamp,
           CAST(CASE WHEN json_type(e, '$.geometry.coordinates[0]') IS NULL THEN 0.0 WHEN json_type(e, '$.geometry.coordinates[0]') = 'NULL' THEN NULL ELSE CASE WHEN json_type(e, '$.geometry.coordinates[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(e, '$.geometry.coordinates[0]') AS DOUBLE) END END AS DOUBLE) AS longitude,
           CAST(CASE WHEN json_type(e, '$.geometry.coordinates[1]') IS NULL THEN 0.0 WHEN json_type(e, '$.geometry.coordinates[1]') = 'NULL' THEN NULL ELSE CASE WHEN json_type(e, '$.geometry.coordinates[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(e, '$.geometry.coordinates[1]') AS DOUBLE) END END AS DOUBLE) AS latitude,
           CAST(CASE WHEN json_type(e, '$.geometry.coordinates[2]') IS NULL THEN 0.0 WHEN json_type(e, '$.geometry.coordinates[2]') = 'NULL' THEN NULL ELSE CASE WHEN json_type(e, '$.geometry.coordinates[2]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(e, '$.geometry.coordinates[2]') AS DOUBLE) END END AS DOUBLE) AS depth,
           CAST(CASE WHEN json_type(e, '$.properties.magType') IS NULL THEN '' WHEN json_type(e, '$.properties.magType') = 'NULL' THEN NULL ELSE CASE WHEN json_type(e, '$.properties.magType') = 'VARCHAR' THEN json_extract_string(e, '$.properties.magType') END END AS VARCHAR) AS mag_type,
           CAST(CASE WHEN json_type(e, '$.properties.nst') IS NULL THEN 0 WHEN json_type(e, '$.properties.nst') = 'NULL' THEN NULL ELSE CASE WHEN json_type(e, '$.properties.nst') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, '$.properties.nst') AS INTEGER) END END AS INTEGER) AS nst,
           CAST(CASE WHEN json_type(e, '$.properties.gap') IS NULL THEN 0.0 WHEN json_type(e, '$.properties.gap') = 'NULL' THEN NULL ELSE CASE WHEN json_type(e, '$.properties.gap') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(e, '$.properties.gap') AS DOUBLE) END END AS DOUBLE) AS gap,
           CAST(CASE WHEN json_type(e, '$.properties.dmin') IS NULL THEN 0.0 WHEN json_type(e, '$.properties.dmin') = 'NULL' THEN NULL ELSE CASE WHEN json_type(e, '$.properties.dmin') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(e, '$.properties.dmin') AS DOUBLE) END END AS DOUBLE) AS dmin,
           CAST(CASE WHEN json_type(e, '$.properties.rms') IS NULL THEN 0.0 WHEN json_type(e, '$.properties.rms') = 'NULL' THEN NULL ELSE CASE WHEN json_type(e, '$.properties.rms') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(e, '$.properties.rms') AS DOUBLE) END END AS DOUBLE) AS rms,
           CAST(CASE WHEN json_type(e, '$.properties.net') IS NULL THEN '' WHEN json_type(e, '$.properties.net') = 'NULL' THEN NULL ELSE CASE WHEN json_type(e, '$.properties.net') = 'VARCHAR' THEN json_extract_string(e, '$.properties.net') END END AS VARCHAR) AS net,
           CAST(CASE WHEN json_type(e, '$.properties.updated') IS NULL THEN '' WHEN json_type(e, '$.properties.updated') = 'NULL' THEN 'None' ELSE CASE WHEN json_type(e, '$.properties.updated') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(e, '$.properties.updated') WHEN json_type(e, '$.properties.updated') = 'BOOLEAN' THEN CASE WHEN json_extract_string(e, '$.properties.updated') = 'true' THEN 'True' ELSE 'False' END END END AS VARCHAR) AS updated,
           CAST(CASE WHEN json_type(e, '$.properties.tz') IS NULL THEN '' WHEN json_type(e, '$.properties.tz') = 'NULL' THEN 'None' ELSE CASE WHEN json_type(e, '$.properties.tz') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(e, '$.properties.tz') WHEN json_type(e, '$.properties.tz') = 'BOOLEAN' THEN CASE WHEN json_extract_string(e, '$.properties.tz') = 'true' THEN 'True' ELSE 'False' END END END AS VARCHAR) AS tz,
           CAST(CASE WHEN json_type(e, '$.properties.url') IS NULL THEN '' WHEN json_type(e, '$.properties.url') = 'NULL' THEN NULL ELSE CASE WHEN json_type(e, '$.properties.url') = 'VARCHAR' THEN json_extract_string(e, '$.properties.url') END END AS VARCHAR) AS url,
           CAST(CASE WHEN json_type(e, '$.properties.detail') IS NULL THEN '' WHEN json_type(e, '$.properties.detail') = 'NULL' THEN NULL ELSE CASE WHEN json_type(e, '$.properties.detail') = 'VARCHAR' THEN json_extract_string(e, '$.properties.detail') END END AS VARCHAR) AS detail,
           CAST(CASE WHEN json_type(e, '$.properties.felt') IS NULL THEN 0 WHEN json_type(e, '$.properties.felt') = 'NULL' THEN NULL ELSE CASE WHEN json_type(e, '$.properties.felt') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, '$.properties.felt') AS INTEGER) END END AS INTEGER) AS felt,
           CAST(CASE WHEN json_type(e, '$.properties.cdi') IS NULL THEN 0.0 WHEN json_type(e, '$.properties.cdi') = 'NULL' THEN NULL ELSE CASE WHEN json_type(e, '$.properties.cdi') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(e, '$.properties.cdi') AS DOUBLE) END END AS DOUBLE) AS cdi,
           CAST(CASE WHEN json_type(e, '$.properties.mmi') IS NULL THEN 0.0 WHEN json_type(e, '$.properties.mmi') = 'NULL' THEN NULL ELSE CASE WHEN json_type(e, '$.properties.mmi') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(e, '$.properties.mmi') AS DOUBLE) END END AS DOUBLE) AS mmi,
           CAST(CASE WHEN json_type(e, '$.properties.alert') IS NULL THEN '' WHEN json_type(e, '$.properties.alert') = 'NULL' THEN NULL ELSE CASE WHEN json_type(e, '$.properties.alert') = 'VARCHAR' THEN json_extract_string(e, '$.properties.alert') END END AS VARCHAR) AS alert,
           CAST(CASE WHEN json_type(e, '$.properties.status') IS NULL THEN '' WHEN json_type(e, '$.properties.status') = 'NULL' THEN NULL ELSE CASE WHEN json_type(e, '$.properties.status') = 'VARCHAR' THEN json_extract_string(e, '$.properties.status') END END AS VARCHAR) AS status,
           CAST(CASE WHEN json_type(e, '$.properties.tsunami') IS NULL THEN 0 WHEN json_type(e, '$.properties.tsunami') = 'NULL' THEN NULL ELSE CASE WHEN json_type(e, '$.properties.tsunami') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, '$.properties.tsunami') AS INTEGER) END END AS INTEGER) AS tsunami,
           CAST(CASE WHEN json_type(e, '$.properties.sig') IS NULL THEN 0 WHEN json_type(e, '$.properties.sig') = 'NULL' THEN NULL ELSE CASE WHEN json_type(e, '$.properties.sig') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, '$.properties.sig') AS INTEGER) END END AS INTEGER) AS sig,
           CAST(CASE WHEN json_type(e, '$.properties.ids') IS NULL THEN '' WHEN json_type(e, '$.properties.ids') = 'NULL' THEN NULL ELSE CASE WHEN json_type(e, '$.properties.ids') = 'VARCHAR' THEN json_extract_string(e, '$.properties.ids') END END AS VARCHAR) AS ids,
           CAST(CASE WHEN json_type(e, '$.properties.sources') IS NULL THEN '' WHEN json_type(e, '$.properties.sources') = 'NULL' THEN NULL ELSE CASE WHEN json_type(e, '$.properties.sources') = 'VARCHAR' THEN json_extract_string(e, '$.properties.sources') END END AS VARCHAR) AS sources,
           CAST(CASE WHEN json_type(e, '$.properties.types') IS NULL THEN '' WHEN json_type(e, '$.properties.types') = 'NULL' THEN NULL ELSE CASE WHEN json_type(e, '$.properties.types') = 'VARCHAR' THEN json_extract_string(e, '$.properties.types') END END AS VARCHAR) AS types,
           CAST(CASE WHEN json_type(e, '$.properties.type') IS NULL THEN '' WHEN json_type(e, '$.properties.type') = 'NULL' THEN NULL ELSE CASE WHEN json_type(e, '$.properties.type') = 'VARCHAR' THEN json_extract_string(e, '$.properties.type') END END AS VARCHAR) AS event_type
    FROM fe WHERE reason IS NULL
)
