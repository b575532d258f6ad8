"""Producer-side operators over archived feed snapshots.

A snapshot is one fetch of a feed.  Its body is parsed once into a VARIANT,
which keeps an absent key apart from an explicit JSON null; every later step
reads typed values out of it with ``try_variant_get`` guarded by the value's
JSON type, so a value of the wrong type becomes null instead of being coerced.

Only polls whose fetch returned status 200 and a JSON object yield features;
each element of the ``features`` array is one feature, with its position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seismiq.functions import codec
from seismiq.functions.classify import MS_PER_DAY, MS_PER_HOUR
from seismiq.operators.ranking import last_value_before
from seismiq.schema import EVENT_COLUMNS, EVENT_FIELDS, Field

POLL_KEY = ("feed", "poll_seq")
FEATURE_KEY = ("feed", "poll_seq", "position")
# Poll numbers per bucket for the cursor scan: bounds the rows a window task holds.
POLL_BUCKET = 4096

REJECT_REASONS = ("not_object", "null_properties", "null_geometry", "null_coordinates", "bad_id")


# ---------------------------------------------------------------- JSON typing

def _kind_of_schema(s: Column) -> Column:
    return (F.when(s.startswith("OBJECT"), F.lit("object"))
            .when(s.startswith("ARRAY"), F.lit("array"))
            .when(s == "STRING", F.lit("string"))
            .when(s == "BOOLEAN", F.lit("boolean"))
            .when(s == "VOID", F.lit("null"))
            .otherwise(F.lit("number")))


def json_type(v: Column) -> Column:
    """The JSON type of a variant: object, array, string, number, boolean or null.

    SQL null (the key is absent) gives SQL null.
    """
    return F.when(v.isNotNull(), _kind_of_schema(F.schema_of_variant(v)))


def _get(v: Column, path: str, as_type: str = "variant") -> Column:
    return F.try_variant_get(v, path, as_type)


def _typed_from(v: Column, kind: Column, schema: Column, f: Field) -> Column:
    """The value of a present, non-null variant as the field's type, else null."""
    if f.stringified:
        # str() of the value: text as is, numbers as their digits, booleans
        # capitalised as Python prints them.
        return (F.when(kind.isin("string", "number"), _get(v, "$", "string"))
                .when(kind == "boolean", F.initcap(_get(v, "$", "string"))))
    if isinstance(f.dtype, T.StringType):
        return F.when(kind == "string", _get(v, "$", "string"))
    if isinstance(f.dtype, T.DoubleType):
        return F.when(kind == "number", _get(v, "$", "double"))
    if isinstance(f.dtype, T.IntegerType):
        return F.when(schema == "BIGINT", _get(v, "$", "int"))
    if isinstance(f.dtype, T.LongType):
        return F.when(schema == "BIGINT", _get(v, "$", "bigint"))
    raise TypeError(f.dtype)


def flatten(df: DataFrame, feature: str = "feature", keep: list[str] | None = None) -> DataFrame:
    """Projects a column of feature variants to the 28 event fields.

    Three projections: each field's value is extracted from the feature once,
    its JSON type is read once, and only then converted.  An absent key takes
    the field's default and an explicit JSON null stays null (updated and tz,
    which are text, take the word 'None').
    """
    keep = keep or [c for c in df.columns if c != feature]
    vals = df.select(*keep, *[_get(F.col(feature), f.feed_path).alias(f"_v{i}")
                              for i, f in enumerate(EVENT_FIELDS)])
    typed = vals.select(*keep, *[c for i in range(len(EVENT_FIELDS)) for c in (
        F.col(f"_v{i}"), F.schema_of_variant(F.col(f"_v{i}")).alias(f"_s{i}"))])
    cols = []
    for i, f in enumerate(EVENT_FIELDS):
        v, sch = F.col(f"_v{i}"), F.col(f"_s{i}")
        null_value = F.lit("None") if f.stringified else F.lit(None).cast(f.dtype)
        value = (F.when(v.isNull(), F.lit(f.default).cast(f.dtype))
                 .when(sch == "VOID", null_value)
                 .otherwise(_typed_from(v, _kind_of_schema(sch), sch, f))).cast(f.dtype)
        cols.append(value.alias(f.name))
    return typed.select(*keep, *cols)


def reject_reason(e: Column) -> Column:
    """Why a producer cannot process a feature, or null when it can.

    The first that applies: not an object; properties, geometry or
    coordinates present and null; an id that is not text and would not read
    as false (null, false, 0, [] and {} are kept, and give a null key).
    """
    props = _get(e, "$.properties")
    geom = _get(e, "$.geometry")
    coords = _get(e, "$.geometry.coordinates")
    idv = _get(e, "$.id")
    id_kind = json_type(idv)
    falsy = ((id_kind == "null")
             | ((id_kind == "boolean") & ~_get(idv, "$", "boolean"))
             | ((id_kind == "number") & (_get(idv, "$", "double") == 0))
             | ((id_kind == "array") & (F.size(_get(idv, "$", "array<variant>")) == 0))
             | ((id_kind == "object") & (F.schema_of_variant(idv) == "OBJECT<>")))
    return (F.when(json_type(e) != "object", F.lit("not_object"))
            .when(F.is_variant_null(props), F.lit("null_properties"))
            .when(F.is_variant_null(geom), F.lit("null_geometry"))
            .when(F.is_variant_null(coords), F.lit("null_coordinates"))
            .when(idv.isNotNull() & (id_kind != "string") & ~falsy, F.lit("bad_id")))


# ---------------------------------------------------------------- polls

def parse_polls(snapshots: DataFrame) -> DataFrame:
    """Every archived row with fetch_ok and the features array (null when there is none).

    fetch_ok: status 200 and a body that parses as a JSON object; of a key that
    occurs twice the last value counts.  The body is parsed where it is read
    and goes no further.  Archived copies of a poll are identical, so callers
    drop them from their own, much narrower rows.
    """
    snapshots.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    polls = snapshots.withColumn("_doc", F.when(F.col("http_status") == 200, F.try_parse_json("body")))
    ok = F.coalesce(json_type(F.col("_doc")) == "object", F.lit(False))
    return polls.select("feed", "poll_seq", "fetched_at_ms", "http_status",
                        ok.alias("fetch_ok"),
                        F.when(ok, _get(F.col("_doc"), "$.features", "array<variant>")).alias("features"))


def document_contents(snapshots: DataFrame) -> DataFrame:
    """What each document holds: its size, when it was generated, its title and its number of features.

    ``parsed`` is false for one that is no JSON object, such as an error page
    or a document that was cut off.
    """
    snapshots.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    doc = snapshots.withColumn("_doc", F.try_parse_json("body"))
    generated, title = (_get(F.col("_doc"), f"$.metadata.{key}") for key in ("generated", "title"))
    features = _get(F.col("_doc"), "$.features", "array<variant>")
    return doc.select(
        "feed", "poll_seq", F.timestamp_millis("fetched_at_ms").alias("fetched_at"),
        F.coalesce(json_type(F.col("_doc")) == "object", F.lit(False)).alias("parsed"),
        F.octet_length("body").cast("long").alias("bytes"),
        F.when(F.schema_of_variant(generated) == "BIGINT", _get(generated, "$", "bigint")).alias("generated_ms"),
        F.when(json_type(title) == "string", _get(title, "$", "string")).alias("title"),
        F.when(features.isNotNull(), F.size(features)).alias("features"))


def explode_features(polls: DataFrame) -> DataFrame:
    """One row per element of each usable poll's features array, with its position."""
    return polls.select("feed", "poll_seq", "fetched_at_ms",
                        F.posexplode("features").alias("position", "feature"))


def feature_explode(snapshots: DataFrame) -> DataFrame:
    f = explode_features(parse_polls(snapshots))
    idv = _get(F.col("feature"), "$.id")
    return f.select("feed", "poll_seq", "fetched_at_ms", "position",
                    F.when(json_type(idv) == "string", _get(idv, "$", "string")).alias("feature_id"),
                    json_type(F.col("feature")).alias("kind")).dropDuplicates(list(FEATURE_KEY))


def classified_features(snapshots: DataFrame) -> DataFrame:
    """Every feature of every archived row with its reject reason (null when accepted)."""
    f = explode_features(parse_polls(snapshots))
    return f.withColumn("reason", reject_reason(F.col("feature")))


def rejects_of(classified: DataFrame, with_feature: bool = False) -> DataFrame:
    """Features with a reason against them; with_feature adds their JSON text."""
    whole = [F.to_json("feature").alias("feature")] if with_feature else []
    return (classified.filter(F.col("reason").isNotNull())
            .select("feed", "poll_seq", "position", "reason",
                    F.to_json(_get(F.col("feature"), "$.id")).alias("id"), *whole)
            .dropDuplicates(list(FEATURE_KEY)))


def flattened_of(classified: DataFrame) -> DataFrame:
    """Accepted features as flat event records, keyed by feed, poll and position."""
    accepted = classified.filter(F.col("reason").isNull())
    return flatten(accepted, "feature", ["feed", "poll_seq", "fetched_at_ms", "position"]).dropDuplicates(list(FEATURE_KEY))


def feature_rejects(snapshots: DataFrame) -> DataFrame:
    return rejects_of(classified_features(snapshots))


def flatten_features(snapshots: DataFrame) -> DataFrame:
    return flattened_of(classified_features(snapshots)).drop("fetched_at_ms")


def poll_counts(snapshots: DataFrame) -> DataFrame:
    """Per poll: fetch_ok and the features fetched, rejected and turned into events.

    Rejections are counted inside each poll's array with a higher-order
    filter, so no feature rows are materialised or shuffled.
    """
    polls = parse_polls(snapshots)
    fetched = F.coalesce(F.size("features"), F.lit(0))
    rejected = F.coalesce(F.size(F.filter("features", lambda e: reject_reason(e).isNotNull())), F.lit(0))
    return polls.select("feed", "poll_seq", "fetched_at_ms", "fetch_ok",
                        fetched.cast("int").alias("features_fetched"),
                        rejected.cast("int").alias("rejected"),
                        (fetched - rejected).cast("int").alias("events_produced")).dropDuplicates(list(POLL_KEY))


# ---------------------------------------------------------------- cursor

def poll_cursors(counts: DataFrame) -> DataFrame:
    """(feed, poll_seq, cursor_ms): end time of the feed's latest earlier non-empty poll.

    counts has one row per poll with fetched_at_ms and features_fetched.
    """
    marked = counts.select("feed", "poll_seq",
                           F.when(F.col("features_fetched") > 0, F.col("fetched_at_ms")).alias("_end"))
    return last_value_before(marked, ["feed"], ["poll_seq"], "_end", "cursor_ms", POLL_BUCKET) \
        .select("feed", "poll_seq", "cursor_ms")


def nonempty_polls(classified: DataFrame) -> DataFrame:
    """The polls that fetched at least one feature, from their exploded features.

    Only these move the cursor, and only these hold features, so the cursor
    needs no second pass over the snapshot bodies.
    """
    return (classified.groupBy("feed", "poll_seq")
            .agg(F.max("fetched_at_ms").alias("fetched_at_ms"), F.count(F.lit(1)).alias("features_fetched")))


def with_cursor(flat: DataFrame, classified: DataFrame) -> DataFrame:
    """Accepted features with their poll's cursor and whether the cursor keeps them."""
    return after_cursor(flat, poll_cursors(nonempty_polls(classified)))


def after_cursor(flat: DataFrame, cursors: DataFrame) -> DataFrame:
    """flat with cursor_ms and kept: whether the event time is known and not before the cursor, or there is no cursor."""
    kept = F.col("cursor_ms").isNull() | (F.col("timestamp").isNotNull() & (F.col("timestamp") >= F.col("cursor_ms")))
    return flat.join(cursors, list(POLL_KEY), "left").withColumn("kept", kept)


def poll_cursor_filter(snapshots: DataFrame) -> DataFrame:
    classified = classified_features(snapshots)
    flat = flattened_of(classified)
    return (with_cursor(flat, classified).filter("kept")
            .select("feed", "poll_seq", "position", "id", "timestamp", "cursor_ms"))


def cursor_lost_events(snapshots: DataFrame) -> DataFrame:
    """Ids a feed served whose every appearance the cursor dropped."""
    classified = classified_features(snapshots)
    flat = flattened_of(classified).filter(F.col("id") != "")
    c = with_cursor(flat, classified)
    first = F.min_by(F.struct("poll_seq", "position", "timestamp"), F.struct("poll_seq", "position"))
    return (c.groupBy("feed", "id")
            .agg(F.count_if("kept").alias("_kept"), first.alias("_f"), F.count(F.lit(1)).alias("appearances"))
            .filter(F.col("_kept") == 0)
            .select("feed", "id", F.col("_f.poll_seq").alias("first_poll_seq"),
                    F.col("_f.position").alias("first_position"), F.col("_f.timestamp").alias("timestamp"),
                    "appearances"))


# ---------------------------------------------------------------- feed audits

def feed_health(feeds: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per configured feed: polls, failures, unusable and empty bodies, copies, longest gap."""
    rows = snapshots.groupBy("feed").agg(F.count(F.lit(1)).alias("_rows"))
    polls = parse_polls(snapshots)
    status_ok = F.coalesce(F.col("http_status") == 200, F.lit(False))
    per_poll = polls.select(
        "feed", "poll_seq", "fetched_at_ms",
        (~status_ok).alias("_failed"),
        (status_ok & (~F.col("fetch_ok") | F.col("features").isNull())).alias("_unusable"),
        (F.coalesce(F.size("features"), F.lit(-1)) == 0).alias("_empty")).dropDuplicates(list(POLL_KEY))
    gaps = last_value_before(per_poll, ["feed"], ["poll_seq"], "fetched_at_ms", "_prev", POLL_BUCKET)
    agg = gaps.groupBy("feed").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if("_failed").alias("failed"),
        F.count_if("_unusable").alias("unusable"),
        F.count_if("_empty").alias("empty"),
        F.max(F.col("fetched_at_ms") - F.col("_prev")).alias("max_gap_ms"))
    out = feeds.select("feed").join(agg, "feed", "left").join(rows, "feed", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "feed",
        F.coalesce("polls", zero).alias("polls"),
        F.coalesce("failed", zero).alias("failed"),
        F.coalesce("unusable", zero).alias("unusable"),
        F.coalesce("empty", zero).alias("empty"),
        F.coalesce(F.col("_rows") - F.col("polls"), zero).alias("duplicate_rows"),
        F.col("max_gap_ms").cast("long").alias("max_gap_ms"))


def backfill_spans(feeds: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Spans of event time that no successful poll of a feed covered, to be fetched again after an outage.

    A successful poll (a features array came back, even an empty one) covers
    its feed's look-back window up to the fetch.  Every poll is matched with
    the latest successful one before it; a span lies between two successful
    polls that are further apart than the window.
    """
    polls = (parse_polls(snapshots).select("feed", "poll_seq", "fetched_at_ms", F.col("features").isNotNull().alias("_ok"))
             .dropDuplicates(list(POLL_KEY)).withColumn("_end", F.when(F.col("_ok"), F.col("fetched_at_ms"))))
    since = last_value_before(polls, ["feed"], ["fetched_at_ms", "poll_seq"], "_end", "from_ms", MS_PER_DAY)
    between = (since.filter(F.col("from_ms").isNotNull()).groupBy("feed", "from_ms")
               .agg(F.min(F.when(F.col("_end") > F.col("from_ms"), F.col("_end"))).alias("_next"),
                    F.count_if(~F.col("_ok")).alias("failed_polls")))
    to = F.col("_next") - F.col("window_hours").cast("long") * MS_PER_HOUR
    return (between.join(feeds.select("feed", "window_hours"), "feed").withColumn("to_ms", to)
            .filter(F.col("to_ms") > F.col("from_ms"))
            .select("feed", "from_ms", "to_ms", (F.col("to_ms") - F.col("from_ms")).alias("length_ms"), "failed_polls"))


def snapshot_event_versions(snapshots: DataFrame) -> DataFrame:
    """Per feed and id: polls holding it, revisions served, magnitude at its last poll."""
    flat = flatten_features(snapshots).filter(F.col("id") != "")
    last = F.max_by("magnitude", F.struct("poll_seq", -F.col("position")))
    return flat.groupBy("feed", "id").agg(
        F.min("poll_seq").alias("first_poll_seq"),
        F.max("poll_seq").alias("last_poll_seq"),
        F.count_distinct("poll_seq").alias("polls"),
        F.count_distinct("updated").alias("versions"),
        last.alias("last_magnitude"))


def feed_publication_lag(snapshots: DataFrame, late_ms: int = 3_600_000) -> DataFrame:
    """Per feed: delay from the quake to the first snapshot holding each event."""
    flat = (flattened_of(classified_features(snapshots))
            .filter((F.col("id") != "") & F.col("timestamp").isNotNull() & (F.col("timestamp") != 0)))
    first = flat.groupBy("feed", "id").agg(
        F.min_by(F.struct("fetched_at_ms", "timestamp"),
                 F.struct("fetched_at_ms", "poll_seq", "position")).alias("_f"))
    lag = F.col("_f.fetched_at_ms") - F.col("_f.timestamp")
    return (first.withColumn("lag_ms", lag)
            .groupBy("feed")
            .agg(F.count(F.lit(1)).alias("events"),
                 (F.avg("lag_ms") / 1000).alias("avg_lag_s"),
                 (F.max("lag_ms") / 1000).alias("max_lag_s"),
                 F.count_if(F.col("lag_ms") > late_ms).alias("late_events")))


# ---------------------------------------------------------------- messages

def to_messages(flat: DataFrame, *keep: str) -> DataFrame:
    """Keyed JSON messages: key = id bytes (null for ''), value = the 28 fields as JSON; keep names further columns."""
    return flat.select("feed", "poll_seq", "position",
                       codec.key_bytes("id").alias("key"),
                       codec.encode_event(EVENT_COLUMNS).alias("value"), *keep)
