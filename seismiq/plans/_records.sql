-- Topic records: each (topic, partition, offset) once, the message key as
-- text, and the value read as a JSON object against the 28 typed event
-- fields (a mismatched or out-of-range value is null; a value that is not a
-- JSON object gives all fields null).  Other queries include this text as
-- the CTE `r`.
raw AS (
    SELECT DISTINCT ON (topic, "partition", "offset") *
    FROM quake_messages
), parsed AS (
    SELECT topic, "partition", "offset", "timestamp" AS kafka_timestamp,
           key,
           CASE WHEN value IS NOT NULL THEN decode(value) END AS v
    FROM raw
), checked AS (
    SELECT *, CASE WHEN v IS NOT NULL AND json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END AS ok
    FROM parsed
), r AS (
    SELECT topic, "partition", "offset", kafka_timestamp,
           CASE WHEN key IS NOT NULL THEN decode(key) END AS event_key, ok,
           CASE WHEN ok THEN CASE WHEN json_type(v, '$.id') IN ('NULL') THEN NULL ELSE json_extract_string(v, '$.id') END END AS id,
           CASE WHEN ok THEN CASE WHEN json_type(v, '$.magnitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.magnitude') AS DOUBLE) WHEN json_type(v, '$.magnitude') = 'VARCHAR' AND json_extract_string(v, '$.magnitude') IN ('NaN', '+NaN', '-NaN') THEN CAST('NaN' AS DOUBLE) WHEN json_type(v, '$.magnitude') = 'VARCHAR' AND json_extract_string(v, '$.magnitude') IN ('Infinity', '+Infinity', '+INF') THEN CAST('Infinity' AS DOUBLE) WHEN json_type(v, '$.magnitude') = 'VARCHAR' AND json_extract_string(v, '$.magnitude') IN ('-Infinity', '-INF') THEN CAST('-Infinity' AS DOUBLE) END END AS magnitude,
           CASE WHEN ok THEN CASE WHEN json_type(v, '$.place') IN ('NULL') THEN NULL ELSE json_extract_string(v, '$.place') END END AS place,
           CASE WHEN ok THEN CASE WHEN json_type(v, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.timestamp') AS BIGINT) END END AS timestamp,
           CASE WHEN ok THEN CASE WHEN json_type(v, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.longitude') AS DOUBLE) WHEN json_type(v, '$.longitude') = 'VARCHAR' AND json_extract_string(v, '$.longitude') IN ('NaN', '+NaN', '-NaN') THEN CAST('NaN' AS DOUBLE) WHEN json_type(v, '$.longitude') = 'VARCHAR' AND json_extract_string(v, '$.longitude') IN ('Infinity', '+Infinity', '+INF') THEN CAST('Infinity' AS DOUBLE) WHEN json_type(v, '$.longitude') = 'VARCHAR' AND json_extract_string(v, '$.longitude') IN ('-Infinity', '-INF') THEN CAST('-Infinity' AS DOUBLE) END END AS longitude,
           CASE WHEN ok THEN CASE WHEN json_type(v, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.latitude') AS DOUBLE) WHEN json_type(v, '$.latitude') = 'VARCHAR' AND json_extract_string(v, '$.latitude') IN ('NaN', '+NaN', '-NaN') THEN CAST('NaN' AS DOUBLE) WHEN json_type(v, '$.latitude') = 'VARCHAR' AND json_extract_string(v, '$.latitude') IN ('Infinity', '+Infinity', '+INF') THEN CAST('Infinity' AS DOUBLE) WHEN json_type(v, '$.latitude') = 'VARCHAR' AND json_extract_string(v, '$.latitude') IN ('-Infinity', '-INF') THEN CAST('-Infinity' AS DOUBLE) END END AS latitude,
           CASE WHEN ok THEN CASE WHEN json_type(v, '$.depth') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.depth') AS DOUBLE) WHEN json_type(v, '$.depth') = 'VARCHAR' AND json_extract_string(v, '$.depth') IN ('NaN', '+NaN', '-NaN') THEN CAST('NaN' AS DOUBLE) WHEN json_type(v, '$.depth') = 'VARCHAR' AND json_extract_string(v, '$.depth') IN ('Infinity', '+Infinity', '+INF') THEN CAST('Infinity' AS DOUBLE) WHEN json_type(v, '$.depth') = 'VARCHAR' AND json_extract_string(v, '$.depth') IN ('-Infinity', '-INF') THEN CAST('-Infinity' AS DOUBLE) END END AS depth,
           CASE WHEN ok THEN CASE WHEN json_type(v, '$.mag_type') IN ('NULL') THEN NULL ELSE json_extract_string(v, '$.mag_type') END END AS mag_type,
           CASE WHEN ok THEN CASE WHEN json_type(v, '$.nst') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.nst') AS INTEGER) END END AS nst,
           CASE WHEN ok THEN CASE WHEN json_type(v, '$.gap') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.gap') AS DOUBLE) WHEN json_type(v, '$.gap') = 'VARCHAR' AND json_extract_string(v, '$.gap') IN ('NaN', '+NaN', '-NaN') THEN CAST('NaN' AS DOUBLE) WHEN json_type(v, '$.gap') = 'VARCHAR' AND json_extract_string(v, '$.gap') IN ('Infinity', '+Infinity', '+INF') THEN CAST('Infinity' AS DOUBLE) WHEN json_type(v, '$.gap') = 'VARCHAR' AND json_extract_string(v, '$.gap') IN ('-Infinity', '-INF') THEN CAST('-Infinity' AS DOUBLE) END END AS gap,
           CASE WHEN ok THEN CASE WHEN json_type(v, '$.dmin') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.dmin') AS DOUBLE) WHEN json_type(v, '$.dmin') = 'VARCHAR' AND json_extract_string(v, '$.dmin') IN ('NaN', '+NaN', '-NaN') THEN CAST('NaN' AS DOUBLE) WHEN json_type(v, '$.dmin') = 'VARCHAR' AND json_extract_string(v, '$.dmin') IN ('Infinity', '+Infinity', '+INF') THEN CAST('Infinity' AS DOUBLE) WHEN json_type(v, '$.dmin') = 'VARCHAR' AND json_extract_string(v, '$.dmin') IN ('-Infinity', '-INF') THEN CAST('-Infinity' AS DOUBLE) END END AS dmin,
           CASE WHEN ok THEN CASE WHEN json_type(v, '$.rms') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.rms') AS DOUBLE) WHEN json_type(v, '$.rms') = 'VARCHAR' AND json_extract_string(v, '$.rms') IN ('NaN', '+NaN', '-NaN') THEN CAST('NaN' AS DOUBLE) WHEN json_type(v, '$.rms') = 'VARCHAR' AND json_extract_string(v, '$.rms') IN ('Infinity', '+Infinity', '+INF') THEN CAST('Infinity' AS DOUBLE) WHEN json_type(v, '$.rms') = 'VARCHAR' AND json_extract_string(v, '$.rms') IN ('-Infinity', '-INF') THEN CAST('-Infinity' AS DOUBLE) END END AS rms,
           CASE WHEN ok THEN CASE WHEN json_type(v, '$.net') IN ('NULL') THEN NULL ELSE json_extract_string(v, '$.net') END END AS net,
           CASE WHEN ok THEN CASE WHEN json_type(v, '$.updated') IN ('NULL') THEN NULL ELSE json_extract_string(v, '$.updated') END END AS updated,
           CASE WHEN ok THEN CASE WHEN json_type(v, '$.tz') IN ('NULL') THEN NULL ELSE json_extract_string(v, '$.tz') END END AS tz,
           CASE WHEN ok THEN CASE WHEN json_type(v, '$.url') IN ('NULL') THEN NULL ELSE json_extract_string(v, '$.url') END END AS url,
           CASE WHEN ok THEN CASE WHEN json_type(v, '$.detail') IN ('NULL') THEN NULL ELSE json_extract_string(v, '$.detail') END END AS detail,
           CASE WHEN ok THEN CASE WHEN json_type(v, '$.felt') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.felt') AS INTEGER) END END AS felt,
           CASE WHEN ok THEN CASE WHEN json_type(v, '$.cdi') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.cdi') AS DOUBLE) WHEN json_type(v, '$.cdi') = 'VARCHAR' AND json_extract_string(v, '$.cdi') IN ('NaN', '+NaN', '-NaN') THEN CAST('NaN' AS DOUBLE) WHEN json_type(v, '$.cdi') = 'VARCHAR' AND json_extract_string(v, '$.cdi') IN ('Infinity', '+Infinity', '+INF') THEN CAST('Infinity' AS DOUBLE) WHEN json_type(v, '$.cdi') = 'VARCHAR' AND json_extract_string(v, '$.cdi') IN ('-Infinity', '-INF') THEN CAST('-Infinity' AS DOUBLE) END END AS cdi,
           CASE WHEN ok THEN CASE WHEN json_type(v, '$.mmi') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.mmi') AS DOUBLE) WHEN json_type(v, '$.mmi') = 'VARCHAR' AND json_extract_string(v, '$.mmi') IN ('NaN', '+NaN', '-NaN') THEN CAST('NaN' AS DOUBLE) WHEN json_type(v, '$.mmi') = 'VARCHAR' AND json_extract_string(v, '$.mmi') IN ('Infinity', '+Infinity', '+INF') THEN CAST('Infinity' AS DOUBLE) WHEN json_type(v, '$.mmi') = 'VARCHAR' AND json_extract_string(v, '$.mmi') IN ('-Infinity', '-INF') THEN CAST('-Infinity' AS DOUBLE) END END AS mmi,
           CASE WHEN ok THEN CASE WHEN json_type(v, '$.alert') IN ('NULL') THEN NULL ELSE json_extract_string(v, '$.alert') END END AS alert,
           CASE WHEN ok THEN CASE WHEN json_type(v, '$.status') IN ('NULL') THEN NULL ELSE json_extract_string(v, '$.status') END END AS status,
           CASE WHEN ok THEN CASE WHEN json_type(v, '$.tsunami') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.tsunami') AS INTEGER) END END AS tsunami,
           CASE WHEN ok THEN CASE WHEN json_type(v, '$.sig') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.sig') AS INTEGER) END END AS sig,
           CASE WHEN ok THEN CASE WHEN json_type(v, '$.ids') IN ('NULL') THEN NULL ELSE json_extract_string(v, '$.ids') END END AS ids,
           CASE WHEN ok THEN CASE WHEN json_type(v, '$.sources') IN ('NULL') THEN NULL ELSE json_extract_string(v, '$.sources') END END AS sources,
           CASE WHEN ok THEN CASE WHEN json_type(v, '$.types') IN ('NULL') THEN NULL ELSE json_extract_string(v, '$.types') END END AS types,
           CASE WHEN ok THEN CASE WHEN json_type(v, '$.event_type') IN ('NULL') THEN NULL ELSE json_extract_string(v, '$.event_type') END END AS event_type
    FROM checked
)
