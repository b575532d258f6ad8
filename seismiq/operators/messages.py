"""Consumer-side operators over topic records.

A record is identified by (topic, partition, offset); identical copies of a
record count once.  Records decode into the 28 event fields and are enriched
with event time, magnitude class, depth class and processing time.  The
monitoring operators here all aggregate per id, hour or partition with
partial (map-side) aggregation, so a key that floods the topic does not pile
up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seismiq.functions import classify, codec
from seismiq.schema import ENRICHED_COLUMNS, EVENT_COLUMNS, WIDTHS

RECORD_KEY = ("topic", "partition", "offset")


def distinct_records(envelopes: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); identical copies count once."""
    return envelopes.dropDuplicates(list(RECORD_KEY))


def decode(envelopes: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """event_key, the 28 fields and kafka_timestamp, plus the record identity.

    Nothing is filtered: a value that is not a JSON object gives a row whose
    event fields are all null.  A ``_payload_ok`` column tells such rows apart.
    """
    decoded = codec.decode_value("value")
    parsed = envelopes.select(*keep, codec.key_text("key").alias("event_key"), decoded.alias("_d"),
                              F.col("value"), F.col("timestamp").alias("kafka_timestamp"))
    # The value is parsed once: the decoded struct is produced by a generator,
    # which later filters on its fields cannot be pushed beneath (they would
    # otherwise be rewritten to parse the JSON a second time).
    once = parsed.select(*keep, "event_key", "kafka_timestamp", "value",
                         F.inline(F.array(F.struct(F.col("_d").alias("_d")))))
    return once.select(*keep, "event_key", *codec.event_fields(F.col("_d")), "kafka_timestamp",
                       codec.is_json_object(F.col("value"), F.col("_d")).alias("_payload_ok"))


def decoded_records(envelopes: DataFrame) -> DataFrame:
    """Decoded records, each (topic, partition, offset) once.

    Values are decoded where they are read and only the decoded fields travel
    through the de-duplicating shuffle, which is narrower than the raw JSON.
    """
    return distinct_records(decode(envelopes))


def classify_columns(df: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Adds event_datetime, magnitude_category, depth_category and processed_at."""
    return df.withColumns({
        "event_datetime": classify.event_datetime("timestamp"),
        "magnitude_category": classify.magnitude_category("magnitude"),
        "depth_category": classify.depth_category("depth"),
        "processed_at": processed_at if processed_at is not None else F.current_timestamp(),
    })


def enrich(envelopes: DataFrame, processed_at: Column | None = None, dedupe: bool = True) -> DataFrame:
    """The whole consumer transform: decode and classify every distinct record."""
    decoded = decoded_records(envelopes) if dedupe else decode(envelopes)
    return classify_columns(decoded, processed_at)


def enriched_view(enriched: DataFrame) -> DataFrame:
    """partition, offset and the 34 enriched columns, as the consumer emits them."""
    return enriched.select("partition", "offset", *ENRICHED_COLUMNS)


def has_id(c: str = "id") -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


# ---------------------------------------------------------------- validation

def refusal_reasons(df: DataFrame) -> Column:
    """Codes for why the event table must refuse a row, in a fixed order.

    'null_id' for a null or empty id, then 'too_long:<column>' for each text
    wider than its column once trailing spaces are removed.
    """
    checks = [F.when(~has_id("id"), F.lit("null_id"))]
    for name, width in WIDTHS.items():
        checks.append(F.when(F.length(F.rtrim(F.col(name))) > width, F.lit(f"too_long:{name}")))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def split_refused(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, refused rows with a ``reasons`` array)."""
    tagged = df.withColumn("reasons", refusal_reasons(df))
    valid = tagged.filter(F.size("reasons") == 0).drop("reasons")
    refused = tagged.filter(F.size("reasons") > 0)
    return valid, refused


def store_rejects(envelopes: DataFrame) -> DataFrame:
    """Records the event table must refuse, with their reasons."""
    _, refused = split_refused(decoded_records(envelopes))
    return refused.select("partition", "offset", "event_key", "id", "reasons")


# ---------------------------------------------------------------- per-id views

def arrival_order() -> Column:
    """Topic arrival order: broker time, then partition, then offset."""
    return F.struct("kafka_timestamp", "partition", "offset")


def first_arrivals(records: DataFrame, columns: list[str]) -> DataFrame:
    """Per id, the chosen columns of the record that arrived first, and its copies.

    min_by is a partial aggregate, so an id holding a large share of the topic
    is reduced on the map side before the shuffle.
    """
    return (records.filter(has_id("id"))
            .groupBy("id")
            .agg(F.min_by(F.struct(*columns), arrival_order()).alias("_first"),
                 F.count(F.lit(1)).alias("copies"))
            .select("id", *[F.col("_first")[c].alias(c) for c in columns], "copies"))


def dedupe_first_arrival(envelopes: DataFrame) -> DataFrame:
    records = decoded_records(envelopes)
    return first_arrivals(records, ["partition", "offset", "kafka_timestamp", "magnitude",
                                    "timestamp", "updated"])


def key_mismatches(envelopes: DataFrame) -> DataFrame:
    """Records whose key text and payload id differ (null against text counts)."""
    records = decoded_records(envelopes)
    return (records.filter(~F.col("event_key").eqNullSafe(F.col("id")))
            .select("partition", "offset", "event_key", "id"))


def decode_error_counts(envelopes: DataFrame) -> DataFrame:
    """Per topic partition: records, undecodable payloads, null keys, missing ids, copies."""
    rows = envelopes.groupBy("partition").agg(F.count(F.lit(1)).alias("_rows"))
    records = decoded_records(envelopes)
    per = records.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(~F.col("_payload_ok")).alias("bad_payload"),
        F.count_if(F.col("event_key").isNull()).alias("null_key"),
        F.count_if(~has_id("id")).alias("no_id"))
    return (per.join(rows, ["partition"])
            .select("partition", "records", "bad_payload", "null_key", "no_id",
                    (F.col("_rows") - F.col("records")).alias("duplicate_rows")))


def revision_history(envelopes: DataFrame) -> DataFrame:
    records = decoded_records(envelopes).filter(has_id("id"))
    rev = classify.revision_number("updated")
    order = F.struct(rev.isNotNull(), F.coalesce(rev, F.lit(0).cast("long")),
                     "kafka_timestamp", "partition", "offset")
    return records.groupBy("id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("updated").alias("revisions"),
        F.min("kafka_timestamp").alias("first_seen"),
        F.max("kafka_timestamp").alias("last_seen"),
        F.min(rev).alias("first_updated"),
        F.max(rev).alias("last_updated"),
        F.max_by("magnitude", order).alias("last_magnitude"))


def delivery_lag_percentiles(envelopes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per delivery hour: records and approximate p50 / p95 of event-to-broker delay."""
    records = decoded_records(envelopes)
    lag = F.when(F.col("timestamp").isNotNull() & (F.col("timestamp") != 0),
                 F.try_subtract(F.unix_micros("kafka_timestamp"), F.try_multiply("timestamp", F.lit(1000))) / 1e6)
    pct = F.percentile_approx(lag, F.array(F.lit(0.5), F.lit(0.95)), accuracy)
    return (records.withColumn("hour", classify.hour_start("kafka_timestamp"))
            .groupBy("hour")
            .agg(F.count(F.lit(1)).alias("records"), pct.alias("_p"))
            .select("hour", "records", F.col("_p")[0].alias("p50_lag_s"), F.col("_p")[1].alias("p95_lag_s")))


def distinct_events_per_hour_approx(envelopes: DataFrame, rsd: float = 0.01) -> DataFrame:
    records = decoded_records(envelopes)
    return (records.withColumn("hour", classify.hour_start("kafka_timestamp"))
            .groupBy("hour")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.approx_count_distinct(F.when(has_id("id"), F.col("id")), rsd).alias("approx_ids")))


def heavy_keys(envelopes: DataFrame, k: int = 20) -> DataFrame:
    """The k message keys with the most records.

    Counting per key is a partial aggregate, so the counts are exact and the
    shuffle carries one row per key and map task; only the top k reach the
    final sort.
    """
    records = distinct_records(envelopes.select("key", *RECORD_KEY))
    return (records.filter(F.col("key").isNotNull())
            .groupBy(codec.key_text("key").alias("event_key"))
            .agg(F.count(F.lit(1)).alias("approx_records"))
            .orderBy(F.desc("approx_records"), F.asc("event_key"))
            .limit(k))


def reclassified_events(envelopes: DataFrame) -> DataFrame:
    """Ids whose magnitude class differs between earliest and latest revision."""
    records = classify_columns(decoded_records(envelopes))
    rev = classify.revision_number("updated")
    records = records.filter(has_id("id") & rev.isNotNull()).withColumn("_rev", rev)
    order = F.struct("_rev", "kafka_timestamp", "partition", "offset")
    picked = F.struct("magnitude", "magnitude_category")
    agg = records.groupBy("id").agg(F.min_by(picked, order).alias("_f"), F.max_by(picked, order).alias("_l"))
    return (agg.filter(F.col("_f.magnitude_category") != F.col("_l.magnitude_category"))
            .select("id", F.col("_f.magnitude").alias("first_magnitude"),
                    F.col("_l.magnitude").alias("last_magnitude"),
                    F.col("_f.magnitude_category").alias("first_category"),
                    F.col("_l.magnitude_category").alias("last_category")))


def latest_revisions(records: DataFrame, columns: list[str]) -> DataFrame:
    """Per id, the chosen columns of the record with the greatest integer revision.

    Ties go to the latest arrival (broker time, then partition, then offset);
    revisions that are not integers rank lowest.
    """
    rev = classify.revision_number("updated")
    order = F.struct(rev.isNotNull(), F.coalesce(rev, F.lit(0).cast("long")),
                     "kafka_timestamp", "partition", "offset")
    return (records.filter(has_id("id"))
            .groupBy("id")
            .agg(F.max_by(F.struct(*columns, rev.alias("_rev")), order).alias("_l"))
            .select("id", *[F.col("_l")[c].alias(c) for c in columns], F.col("_l._rev").alias("_rev")))


def stale_stored_events(stored: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Stored events whose revision is older than the newest one on the topic."""
    records = decoded_records(envelopes)
    latest = latest_revisions(records, ["magnitude", "status"])
    s = stored.select("id", classify.revision_number("updated").alias("stored_updated"),
                      F.col("magnitude").alias("stored_magnitude"))
    return (s.join(latest, "id")
            .filter(F.col("stored_updated").isNull() | (F.col("_rev") > F.col("stored_updated")))
            .select("id", "stored_updated", F.col("_rev").alias("latest_updated"), "stored_magnitude",
                    F.col("magnitude").alias("latest_magnitude"), F.col("status").alias("latest_status")))


def store_latency(stored: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Per stored event: seconds from the quake to first delivery and to insertion."""
    records = decoded_records(envelopes)
    first = (records.filter(F.col("id").isNotNull())
             .groupBy("id").agg(F.min("kafka_timestamp").alias("first_seen")))
    ts_ok = F.col("timestamp").isNotNull() & (F.col("timestamp") != 0)

    def since_quake(t: str) -> Column:
        return F.when(ts_ok & F.col(t).isNotNull(),
                      F.try_subtract(F.unix_micros(t), F.try_multiply("timestamp", F.lit(1000))) / 1e6)

    return (stored.select("id", "timestamp", "created_at").join(first, "id", "left")
            .select("id", "timestamp", "first_seen", "created_at",
                    since_quake("first_seen").alias("to_topic_s"),
                    since_quake("created_at").alias("to_store_s")))


def event_history(envelopes: DataFrame) -> DataFrame:
    """Every revision of an event that was ever the newest known one, with the time for which it was.

    A revision counts from its first delivery, so an id that floods the topic
    is reduced to one row per revision before the shuffle.  Of revisions that
    arrive at one moment only the greatest counts, and one below an earlier
    delivered revision never does.
    """
    fields = [c for c in EVENT_COLUMNS if c != "id"]
    revisions = (decode(envelopes).withColumn("_rev", classify.revision_number("updated"))
                 .filter((F.col("id") != "") & F.col("_rev").isNotNull())
                 .groupBy("id", "_rev")
                 .agg(F.min_by(F.struct("kafka_timestamp", *fields), F.struct("kafka_timestamp", "partition", "offset")).alias("_r")))
    by_time = Window.partitionBy("id").orderBy(F.col("_r.kafka_timestamp"), F.col("_rev").desc())
    known = (revisions.withColumn("_best", F.max("_rev").over(by_time.rowsBetween(Window.unboundedPreceding, -1)))
             .filter(F.col("_best").isNull() | (F.col("_rev") > F.col("_best"))))
    in_order = Window.partitionBy("id").orderBy("_rev")
    return known.select("id", F.row_number().over(in_order).alias("version"), F.col("_r.kafka_timestamp").alias("valid_from"),
                        F.lead("_r.kafka_timestamp").over(in_order).alias("valid_to"), *[F.col("_r")[c].alias(c) for c in fields])


# ---------------------------------------------------------------- payload audit

#: One character for each JSON type, so that the shape of a whole payload is a short text.
TYPE_CODES = {"absent": "-", "null": "0", "string": "s", "integer": "i", "number": "n", "boolean": "b", "object": "o", "array": "a"}


def _payload_shape(text: Column, typed: Column) -> Column:
    """The (field, code) pairs of a payload, in order, from its values as text and as variants.

    Of a key that occurs twice the last value counts.  Spark reads no variant
    where an object inside the payload repeats a key; the text alone decides then.
    """
    def type_code(value: Column, variant: Column) -> Column:
        code = lambda name: F.lit(TYPE_CODES[name])
        plain = (F.when(value.isin("true", "false"), code("boolean")).when(value.rlike("^-?[0-9]+$"), code("integer"))
                 .when(value.rlike('^(-?[0-9]|"[-+]?(NaN|INF|Infinity)"$)'), code("number"))
                 .when(value.startswith("{"), code("object")).when(value.startswith("["), code("array")).otherwise(code("string")))
        return F.when(value.isNull(), code("null")).when(F.schema_of_variant(variant) == "STRING", code("string")).otherwise(plain)

    keys = F.map_keys(text)
    last = F.size(F.array_distinct(keys)) == F.size(keys)
    pairs = F.transform(F.map_entries(text), lambda e, i: F.struct(
        e["key"].alias("field"), type_code(e["value"], F.get(F.map_values(typed), i)).alias("code"),
        (last | ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), e["key"])).alias("counts")))
    present = F.transform(F.filter(pairs, lambda p: p["counts"]), lambda p: F.struct(p["field"], p["code"]))
    absent = F.transform(F.array_except(F.array(*map(F.lit, EVENT_COLUMNS)), keys), lambda k: F.struct(k.alias("field"), F.lit(TYPE_CODES["absent"]).alias("code")))
    return F.array_sort(F.concat(present, absent))


def record_shapes(envelopes: DataFrame) -> DataFrame:
    """Each record whose payload is a JSON object, once, with the payload's shape.

    ``declared`` has one type code for each event field, in the order of their
    names, and ``others`` the fields that are not declared, so a record takes
    little room where copies are told apart.
    """
    options = "map('allowNonNumericNumbers', 'true')"
    parsed = envelopes.select(*RECORD_KEY, "timestamp", F.col("value").cast("string").alias("value")).select(
        *RECORD_KEY, "timestamp", F.expr(f"from_json(value, 'map<string, string>', {options})").alias("text"),
        F.expr(f"from_json(value, 'map<string, variant>', {options})").alias("typed"))
    # As a generator's output the maps are parsed once, and the shape is found once, however often they are referred to.
    once = parsed.filter("text IS NOT NULL").select(*RECORD_KEY, "timestamp", F.inline(F.array(F.struct("text", "typed"))))
    shape = _payload_shape(F.col("text"), F.col("typed")).alias("shape")
    unknown = F.array_except(F.map_keys("text"), F.array(*map(F.lit, EVENT_COLUMNS))).alias("unknown")
    shaped = once.select(*RECORD_KEY, "timestamp", F.inline(F.array(F.struct(shape, unknown))))
    is_unknown = lambda p: F.array_contains("unknown", p["field"])
    return distinct_records(shaped.select(
        *RECORD_KEY, "timestamp", F.array_join(F.transform("shape", lambda p: F.when(~is_unknown(p), p["code"])), "").alias("declared"),
        F.filter("shape", is_unknown).alias("others")))


def field_audit(envelopes: DataFrame) -> DataFrame:
    """How often each top-level field of the payloads occurs with each JSON type, and when first and last.

    Declared event fields that a payload lacks count as absent, so their counts
    add up to the number of JSON objects.  Producers write few different
    shapes: records are counted by shape first, and only the shapes are taken apart.
    """
    shapes = (record_shapes(envelopes).groupBy("declared", "others")
              .agg(F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")))
    fields = F.transform(F.array(*map(F.lit, sorted(EVENT_COLUMNS))), lambda name, i: F.struct(
        name.alias("field"), F.substring(F.col("declared"), i + 1, F.lit(1)).alias("code")))
    json_type = F.create_map(*[F.lit(x) for name, code in TYPE_CODES.items() for x in (code, name)])[F.col("code")]
    return (shapes.select("records", "first_seen", "last_seen", F.inline(F.concat(fields, "others"))).groupBy("field", "code")
            .agg(F.sum("records").alias("records"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
            .select("field", json_type.alias("json_type"), F.col("field").isin(*EVENT_COLUMNS).alias("declared"), "records", "first_seen", "last_seen"))
