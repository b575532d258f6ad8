"""The dashboard's slice and the six views computed from it.

The slice is the newest stored events inserted within a look-back window,
ordered by event time (newest first, nulls first, ties by id) and capped at a
row limit.  With the default cap the slice is a top-k, planned as a bounded
sort; with ``limit=None`` the views aggregate the whole window directly.
Bounds that a view needs from the whole slice (least and greatest values) are
scalar subqueries, evaluated once and inlined, not joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seismiq.functions import classify, text
from seismiq.schema import TIME_RANGES

DEFAULT_HOURS = 24
DEFAULT_LIMIT = 1000
BINS = 20

VIEW_COLUMNS = ["id", "magnitude", "place", "timestamp", "longitude", "latitude", "depth",
                "magnitude_category", "depth_category", "event_datetime", "created_at"]


def slice_order() -> list[Column]:
    return [F.desc_nulls_first("timestamp"), F.asc("id")]


def default_as_of(stored: DataFrame) -> Column:
    """The greatest insert time in the table, as a literal.

    It is fetched first (one value; Parquet can answer it from file footers)
    so that the window filter is a literal comparison, which the scan pushes
    down to skip files, row groups and insert-date partitions.
    """
    latest = stored.agg(F.max("created_at").alias("m")).first()["m"]
    return F.lit(latest).cast("timestamp") if latest is not None else F.lit(None).cast("timestamp")


def _as_of_col(stored: DataFrame, as_of) -> Column:
    if as_of is None:
        return default_as_of(stored)
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, (int, float)):
        return F.timestamp_micros(F.lit(int(as_of * 1000)))
    if isinstance(as_of, dt.datetime):
        return F.lit(as_of)
    return F.to_timestamp(F.lit(str(as_of)))


def ingest_window(stored: DataFrame, hours: float = DEFAULT_HOURS, as_of=None) -> DataFrame:
    """Rows inserted at or after as_of - hours (inclusive, no upper bound)."""
    cutoff = _as_of_col(stored, as_of) - F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), F.lit(float(hours) * 3600.0))
    out = stored.filter(F.col("created_at") >= cutoff)
    if "created_date" in stored.columns:
        # A table in the clustered layout is partitioned by insert date.
        out = out.filter(F.col("created_date") >= classify.date_of(cutoff))
    return out


def with_classes(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "magnitude_category": classify.magnitude_category("magnitude"),
        "depth_category": classify.depth_category("depth"),
        "event_datetime": classify.event_datetime("timestamp"),
    })


def dashboard_slice(stored: DataFrame, hours: float = DEFAULT_HOURS, limit: int | None = DEFAULT_LIMIT,
                    as_of=None) -> DataFrame:
    """The slice, in no particular physical order (sort it with slice_order())."""
    window = ingest_window(stored, hours, as_of)
    if limit is not None:
        window = window.orderBy(*slice_order()).limit(int(limit))
    return with_classes(window)


def recent_events(stored: DataFrame, hours: float = DEFAULT_HOURS, limit: int | None = DEFAULT_LIMIT,
                  as_of=None) -> DataFrame:
    """The slice with its 1-based rank in slice order and the 11 view columns."""
    s = dashboard_slice(stored, hours, limit, as_of).select(*VIEW_COLUMNS)
    if limit is not None:
        # At most `limit` rows: one small ordered window.
        return s.withColumn("rank", F.row_number().over(Window.orderBy(*slice_order()))) \
            .select("rank", *VIEW_COLUMNS)
    from seismiq.operators.ranking import global_rank
    return global_rank(s, slice_order(), "rank").select("rank", *VIEW_COLUMNS)


def summary_stats(slice_df: DataFrame) -> DataFrame:
    """Slice rows, mean and maximum magnitude (null and NaN skipped)."""
    m = classify.number_or_null("magnitude")
    return slice_df.agg(F.count(F.lit(1)).alias("total_events"),
                        F.avg(m).alias("avg_magnitude"),
                        F.max(m).alias("max_magnitude"))


def headline_cards(stored: DataFrame, as_of=None, look_backs: tuple[int, ...] = TIME_RANGES) -> DataFrame:
    """Per look-back in hours the number of events, their mean and their greatest magnitude as display text.

    All look-backs come from one pass over the table, without a row cap.  as_of
    defaults to the latest insert time; an empty window shows '0' and nulls.
    """
    end = stored.agg(F.max("created_at")).scalar() if as_of is None else F.lit(as_of).cast("timestamp")
    m = classify.number_or_null("magnitude")
    figures = []
    for hours in look_backs:
        inside = F.col("created_at") >= end - F.make_dt_interval(hours=F.lit(hours))
        figures += [F.count_if(inside).alias(f"n{hours}"), F.avg(F.when(inside, m)).alias(f"mean{hours}"),
                    F.max(F.when(inside, m)).alias(f"max{hours}")]
    cards = [F.struct(F.lit(h).alias("hours"), F.col(f"n{h}").cast("string").alias("total_text"),
                      text.fixed_decimals(f"mean{h}", 2).alias("average_text"),
                      text.fixed_decimals(f"max{h}", 2).alias("maximum_text")) for h in look_backs]
    return stored.agg(*figures).select(F.inline(F.array(*cards)))


def histogram(slice_df: DataFrame, column: str, bins: int = BINS) -> DataFrame:
    """Counts in equal-width bins over the non-null, non-NaN [lo, hi] of a column.

    bin = floor((x - lo) * bins / (hi - lo)), capped at bins - 1, and 0 for
    every value when hi = lo.  Only non-empty bins are returned.
    """
    values = slice_df.select(classify.number_or_null(column).alias("x")).filter(F.col("x").isNotNull())
    # One scalar subquery for both bounds: evaluated once, reused where it appears.
    bounds = values.agg(F.struct(F.min("x").alias("lo"), F.max("x").alias("hi"))).scalar()
    lo, hi = bounds["lo"], bounds["hi"]
    width = hi - lo
    b = F.when(width == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("x") - lo) * bins / width), F.lit(bins - 1))).cast("int")
    counts = values.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    return counts.select("bin",
                         (lo + F.col("bin") * width / bins).alias("bin_lo"),
                         (lo + (F.col("bin") + 1) * width / bins).alias("bin_hi"),
                         "count")


def hourly_counts(slice_df: DataFrame) -> DataFrame:
    """Events per UTC hour of event time; hours without events give no row."""
    return (slice_df.filter(F.col("timestamp").isNotNull())
            .groupBy(classify.event_hour("timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("count")))


def map_points(slice_df: DataFrame, max_size: float = 15.0) -> DataFrame:
    """One point per positioned event with label, marker size and colour value."""
    m = classify.number_or_null("magnitude")
    bounds = slice_df.agg(F.struct(F.max(m).alias("hi"), F.min(m).alias("lo"))).scalar()
    hi, lo = bounds["hi"], bounds["lo"]
    ok = classify.is_number("magnitude")
    size = F.when(ok & hi.isNotNull() & (hi > 0),
                  max_size * F.sqrt(F.greatest(F.col("magnitude"), F.lit(0.0)) / hi)).otherwise(F.lit(0.0))
    colour = F.when(~ok, F.lit(None).cast("double")).when(hi == lo, F.lit(0.0)) \
        .otherwise((F.col("magnitude") - lo) / (hi - lo))
    return (slice_df.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .select("id", "latitude", "longitude", F.col("place").alias("label"), "magnitude", "depth",
                    size.alias("marker_size"), colour.alias("color_value")))


def latest_table(slice_df: DataFrame, rows: int = 10) -> DataFrame:
    """The first rows of the slice with place, magnitude, depth and time as text."""
    top = slice_df.orderBy(*slice_order()).limit(rows)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*slice_order())))
            .select("rank", "place",
                    text.one_decimal("magnitude").alias("magnitude_text"),
                    text.with_unit(text.one_decimal("depth"), " km").alias("depth_text"),
                    text.second_text("timestamp").alias("time_text")))


VIEW_NAMES = ("summary_stats", "map_points", "magnitude_histogram", "depth_histogram",
              "hourly_counts", "latest_table")


def views_of_slice(s: DataFrame) -> dict[str, DataFrame]:
    """The six views of one slice."""
    return {
        "summary_stats": summary_stats(s),
        "map_points": map_points(s),
        "magnitude_histogram": histogram(s, "magnitude"),
        "depth_histogram": histogram(s, "depth"),
        "hourly_counts": hourly_counts(s),
        "latest_table": latest_table(s),
    }


def dashboard_views(stored: DataFrame, hours: float = DEFAULT_HOURS, limit: int | None = DEFAULT_LIMIT,
                    as_of=None) -> dict[str, DataFrame]:
    """All six views from one slice (lazy; see write_views to compute them together)."""
    return views_of_slice(dashboard_slice(stored, hours, limit, as_of))


def write_views(stored: DataFrame, paths: dict[str, str], hours: float = DEFAULT_HOURS,
                limit: int | None = DEFAULT_LIMIT, as_of=None) -> None:
    """Computes one refresh: the slice is persisted, read once, and released after the writes."""
    s = dashboard_slice(stored, hours, limit, as_of).persist()
    try:
        for name, df in views_of_slice(s).items():
            df.write.mode("overwrite").parquet(paths[name])
    finally:
        s.unpersist()


def views_as_rows(views: dict[str, DataFrame]) -> DataFrame:
    """The views in one frame: view name and each row as a JSON object."""
    frames = [df.select(F.lit(name).alias("view"), F.to_json(F.struct(*df.columns)).alias("row"))
              for name, df in views.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------- logged refreshes

def request_views(spark: SparkSession, requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Answers every logged refresh: count, mean and max magnitude in its window.

    A window [t - h, t] of insert time is split into whole hours, answered from
    per-hour partial aggregates, and the two partial hours at its ends, answered
    from the rows of those hours only.  Each request touches at most h + 1
    hourly rows and the raw rows of two hours, whatever the table size.
    """
    H = 3_600_000_000  # microseconds per hour
    valid = F.coalesce(F.col("time_range").isin(*TIME_RANGES), F.lit(False))
    reqs = requests.select("request_id", "session_id", "time_range", "requested_at",
                           valid.alias("valid"))
    r = (reqs.filter("valid")
         .withColumn("t1", F.unix_micros("requested_at"))
         .withColumn("t0", F.col("t1") - F.col("time_range").cast("long") * H))
    # Whole hours strictly inside (t0, t1): buckets b with b*H >= t0 and (b+1)*H <= t1.
    r = r.withColumn("b_lo", F.ceil(F.col("t0") / H).cast("long")) \
         .withColumn("b_hi", (F.floor(F.col("t1") / H) - 1).cast("long"))
    rows = stored.filter(F.col("created_at").isNotNull()).select(
        F.unix_micros("created_at").alias("c"), classify.number_or_null("magnitude").alias("m"))
    rows = rows.withColumn("b", F.floor(F.col("c") / H).cast("long"))
    hourly = rows.groupBy("b").agg(F.count(F.lit(1)).alias("n"), F.sum("m").alias("s"),
                                   F.count("m").alias("k"), F.max("m").alias("mx"))
    whole = (r.filter(F.col("b_lo") <= F.col("b_hi"))
             .select("request_id", F.explode(F.sequence("b_lo", "b_hi")).alias("b"))
             .join(hourly, "b")
             .select("request_id", "n", "s", "k", "mx"))
    # Rows of the edge hours (those not wholly inside), filtered exactly.
    edges = (r.select("request_id", "t0", "t1", "b_lo", "b_hi", F.explode(F.array_distinct(F.array(
                 F.floor(F.col("t0") / H).cast("long"), F.floor(F.col("t1") / H).cast("long")))).alias("b"))
             .filter((F.col("b") < F.col("b_lo")) | (F.col("b") > F.col("b_hi"))))
    partial = (edges.join(rows, "b")
               .filter((F.col("c") >= F.col("t0")) & (F.col("c") <= F.col("t1")))
               .groupBy("request_id")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("m").alias("s"), F.count("m").alias("k"),
                    F.max("m").alias("mx")))
    parts = whole.unionByName(partial).groupBy("request_id").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("k").alias("k"), F.max("mx").alias("mx"))
    out = reqs.join(parts, "request_id", "left")
    return out.select(
        "request_id", "session_id", "time_range", "valid",
        F.when(F.col("valid"), F.coalesce(F.col("n"), F.lit(0))).cast("long").alias("events"),
        F.when(F.col("valid") & (F.col("k") > 0), F.col("s") / F.col("k")).alias("avg_magnitude"),
        F.when(F.col("valid"), F.col("mx")).alias("max_magnitude"))
