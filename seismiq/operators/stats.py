"""Analytics over the stored event table.

Every operator here is a grouped aggregate with map-side partial aggregation,
or works on an already aggregated table (one row per hour or per network and
hour), so its cost grows with the table but no task holds a raw group.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seismiq.functions import classify


def classify_events(stored: DataFrame) -> DataFrame:
    """Event time, hour, magnitude class and depth class for every stored event."""
    return stored.select(
        "id",
        classify.event_datetime("timestamp").alias("event_datetime"),
        classify.event_hour("timestamp").alias("event_hour"),
        classify.magnitude_category("magnitude").alias("magnitude_category"),
        classify.depth_category("depth").alias("depth_category"))


def category_matrix(stored: DataFrame) -> DataFrame:
    """Events and mean magnitude per (magnitude class, depth class) cell."""
    return (stored.groupBy(classify.magnitude_category("magnitude").alias("magnitude_category"),
                           classify.depth_category("depth").alias("depth_category"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.avg(classify.number_or_null("magnitude")).alias("avg_magnitude")))


def daily_network_counts(stored: DataFrame, threshold: float = 2.5) -> DataFrame:
    """Per UTC day of event time and network: events, mean and max magnitude, strong events."""
    m = classify.number_or_null("magnitude")
    return (stored.filter(F.col("timestamp").isNotNull())
            .groupBy(classify.utc_day("timestamp").alias("day"), "net")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.avg(m).alias("avg_magnitude"),
                 F.max(m).alias("max_magnitude"),
                 F.count_if(classify.is_number("magnitude") & (F.col("magnitude") >= threshold))
                 .alias("m25_events")))


def largest_per_day(stored: DataFrame, k: int = 10) -> DataFrame:
    """Top k events by magnitude on each UTC day of event time.

    ``row_number() <= k`` lets the planner insert a partial group limit before
    the shuffle, so each map task forwards at most k rows per day.
    """
    d = (stored.filter(F.col("timestamp").isNotNull() & classify.is_number("magnitude"))
         .select(classify.utc_day("timestamp").alias("day"), "id", "magnitude", "place", "depth"))
    w = Window.partitionBy("day").orderBy(F.desc("magnitude"), F.asc("id"))
    return (d.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("day", "rank", "id", "magnitude", "place", "depth"))


def rolling_24h_counts(stored: DataFrame, span_hours: int = 24) -> DataFrame:
    """Events per active hour and in the trailing span of hours ending with it.

    Each hour's count is sent to the span of hours it contributes to and summed
    there: a fully parallel aggregate over the hourly table, with no global
    window.
    """
    hourly = (stored.filter(F.col("timestamp").isNotNull())
              .groupBy(classify.hour_index("timestamp").alias("h"))
              .agg(F.count(F.lit(1)).alias("n")))
    spread = hourly.select(F.explode(F.sequence(F.lit(0), F.lit(span_hours - 1))).alias("d"), "h", "n") \
        .select((F.col("h") + F.col("d")).alias("h"), "n", (F.col("d") == 0).alias("own"))
    out = (spread.groupBy("h")
           .agg(F.sum(F.when(F.col("own"), F.col("n"))).alias("events"),
                F.sum("n").alias("trailing_24h"))
           .filter(F.col("events").isNotNull()))
    return out.select(F.timestamp_seconds(F.col("h") * 3600).alias("hour"),
                      F.col("events").cast("long").alias("events"),
                      F.col("trailing_24h").cast("long").alias("trailing_24h"),
                      (F.col("trailing_24h") / span_hours).alias("mean_24h"))


def rate_anomalies(stored: DataFrame, baseline_hours: int = 168, min_events: int = 5,
                   sigmas: float = 3.0) -> DataFrame:
    """Network-hours far above that network's hourly rate over the previous week.

    The baseline mean and population deviation count silent hours as zero, so
    they come from sums over the active hours of the preceding window divided
    by its full length.  The window runs over the per-(net, hour) table, whose
    size per network is bounded by the number of hours, not by the raw rows.
    """
    hourly = (stored.filter(F.col("timestamp").isNotNull())
              .groupBy("net", classify.hour_index("timestamp").alias("h"))
              .agg(F.count(F.lit(1)).alias("events")))
    w = Window.partitionBy("net").orderBy("h").rangeBetween(-baseline_hours, -1)
    s = F.coalesce(F.sum("events").over(w), F.lit(0)).cast("double")
    q = F.coalesce(F.sum(F.col("events") * F.col("events")).over(w), F.lit(0)).cast("double")
    out = hourly.withColumn("_s", s).withColumn("_q", q)
    mean = F.col("_s") / baseline_hours
    var = F.greatest(F.col("_q") / baseline_hours - mean * mean, F.lit(0.0))
    out = out.withColumn("baseline_mean", mean).withColumn("baseline_sd", F.sqrt(var))
    return out.select(
        "net", F.timestamp_seconds(F.col("h") * 3600).alias("hour"), "events",
        "baseline_mean", "baseline_sd",
        ((F.col("events") >= min_events)
         & (F.col("events") > F.col("baseline_mean") + sigmas * F.col("baseline_sd"))).alias("flagged"))


def map_density_grid(stored: DataFrame, cell_degrees: float = 1.0) -> DataFrame:
    """Events and largest magnitude per longitude/latitude cell."""
    ok = classify.is_number("longitude") & classify.is_number("latitude")
    return (stored.filter(ok)
            .groupBy(F.floor(F.col("longitude") / cell_degrees).cast("int").alias("cell_lon"),
                     F.floor(F.col("latitude") / cell_degrees).cast("int").alias("cell_lat"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.max(classify.number_or_null("magnitude")).alias("max_magnitude")))


def magnitude_percentiles_approx(stored: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile magnitude per network."""
    pct = F.percentile_approx("magnitude", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), accuracy)
    return (stored.filter(classify.is_number("magnitude"))
            .groupBy("net")
            .agg(F.count(F.lit(1)).alias("events"), pct.alias("_p"))
            .select("net", "events", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"),
                    F.col("_p")[2].alias("p99")))


def _bound(c: str, lo, hi) -> Column | None:
    conds = []
    if lo is not None:
        conds.append(F.col(c) >= F.lit(lo))
    if hi is not None:
        conds.append(F.col(c) <= F.lit(hi))
    if not conds:
        return None
    cond = conds[0]
    for x in conds[1:]:
        cond = cond & x
    if c != "timestamp":
        cond = cond & ~F.isnan(c)
    return cond


def range_scan(stored: DataFrame, t_from=None, t_to=None, m_lo=None, m_hi=None,
               lon_lo=None, lon_hi=None, lat_lo=None, lat_hi=None) -> DataFrame:
    """Rows within every given inclusive bound; absent bounds do not filter.

    Range predicates reach the Parquet scan as pushed filters, so files and
    row groups whose min/max lie outside the bounds are skipped.
    """
    out = stored
    for c, lo, hi in (("timestamp", t_from, t_to), ("magnitude", m_lo, m_hi),
                      ("longitude", lon_lo, lon_hi), ("latitude", lat_lo, lat_hi)):
        cond = _bound(c, lo, hi)
        if cond is not None:
            out = out.filter(cond)
    return out


def gutenberg_richter_b_value(stored: DataFrame, bin_width: float = 0.1, min_events: int = 2) -> DataFrame:
    """Per network: completeness magnitude and maximum-likelihood b-value.

    Magnitudes are rounded to bins.  The completeness magnitude Mc is the bin
    holding the most events (maximum curvature; ties go to the lower bin).
    Over events in bins from Mc on, b = log10(1 + w / (mean(M) - Mc)) / w with
    bin width w, the maximum-likelihood estimate for binned magnitudes, and its
    standard error is b / sqrt(n).  Two grouped aggregates and a join of one
    row per network.
    """
    m = (stored.filter(classify.is_number("magnitude"))
         .select("net", (F.floor(F.round(F.col("magnitude") / bin_width, 6) + 0.5) * bin_width).alias("bin")))
    per_bin = m.groupBy("net", "bin").agg(F.count(F.lit(1)).alias("n"))
    mc = per_bin.groupBy("net").agg(F.max_by("bin", F.struct("n", -F.col("bin"))).alias("mc"))
    above = per_bin.join(mc, per_bin["net"].eqNullSafe(mc["net"])).drop(mc["net"]).filter(F.col("bin") >= F.col("mc") - 1e-9)
    agg = above.groupBy("net", "mc").agg(F.sum("n").alias("events"), (F.sum(F.col("bin") * F.col("n")) / F.sum("n")).alias("mean_magnitude"))
    over = F.col("mean_magnitude") - F.col("mc")
    b = F.when((F.col("events") >= min_events) & (over > 1e-9), F.log10(1 + bin_width / over) / bin_width)
    return agg.select("net", F.round("mc", 6).alias("mc"), "events", "mean_magnitude", b.alias("b_value"),
                      (b / F.sqrt(F.col("events"))).alias("b_stderr"))


def network_completeness_by_day(stored: DataFrame) -> DataFrame:
    """Per UTC day and network: completeness magnitude and b-value, to watch station coverage change.

    Magnitudes fall in bins of 0.1; the fullest bin (the lower one on ties) is
    the completeness magnitude.  b follows from the mean bin centre of the
    events from there on, and is null when they all share that bin.  Times
    outside the years 1 to 9999 are left out, as null ones are.
    """
    finite = classify.is_number("magnitude") & (F.abs("magnitude") < float("inf"))
    day = F.when(classify.event_datetime("timestamp").isNotNull(), classify.utc_day("timestamp"))
    per_bin = (stored.filter(finite).select(day.alias("day"), "net", F.floor(F.col("magnitude") * 10 + 0.5).alias("bin"))
               .filter(F.col("day").isNotNull())
               .groupBy("day", "net", "bin").agg(F.count(F.lit(1)).alias("n")))
    fullest = F.max(F.struct("n", (-F.col("bin")).alias("low"))).over(Window.partitionBy("day", "net"))
    marked = per_bin.withColumn("mc", -fullest["low"])
    above = F.col("bin") >= F.col("mc")
    mean = F.sum(F.when(above, F.col("bin").cast("double") * F.col("n"))) / F.sum(F.when(above, F.col("n"))) / 10
    figures = marked.groupBy("day", "net", "mc").agg(
        F.sum("n").alias("events"), F.sum(F.when(above, F.col("n"))).alias("events_above"),
        mean.alias("mean"), F.max("bin").alias("top"))
    b = F.when(F.col("top") > F.col("mc"), math.log10(math.e) / (F.col("mean") - (F.col("mc") / 10 - 0.05)))
    return figures.select("day", "net", "events", (F.col("mc") / 10).alias("completeness"), "events_above", b.alias("b_value"))


def region_activity(stored: DataFrame) -> DataFrame:
    """Events, largest magnitude, felt reports and latest event per region.

    The region is what follows the last comma of the place text (all of it
    without a comma), in lower case with single spaces; '' if there is none.
    """
    named = F.trim(F.regexp_replace(F.substring_index("place", ",", -1), r"[\s\p{Z}]+", " "))
    return (stored.groupBy(F.coalesce(F.lower(named), F.lit("")).alias("region"))
            .agg(F.count(F.lit(1)).alias("events"), F.max(classify.number_or_null("magnitude")).alias("max_magnitude"),
                 F.sum(F.coalesce(F.col("felt"), F.lit(0)).cast("long")).alias("felt_reports"),
                 F.max("timestamp").alias("last_event_ms")))


EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = EARTH_RADIUS_KM * 3.141592653589793 / 180


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km between two positions in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(a), F.lit(1.0)))


def _cell(degree: Column) -> Column:
    """A whole degree of longitude, the same after a turn around the globe."""
    return F.pmod(degree, F.lit(360))


def aftershock_sequences(stored: DataFrame, min_magnitude: float = 5.0) -> DataFrame:
    """Per event of magnitude min_magnitude or more: the smaller events that followed it
    within its Gardner-Knopoff space-time window.

    Window: L = 10^(0.1238 M + 0.983) km; T = 10^(0.032 M + 2.7389) days for
    M >= 6.5, else 10^(0.5409 M - 0.547) days.  An aftershock comes after the
    main event, at most T later, at most L away (great circle), with a smaller
    magnitude.  Main events are spread over the days and one-degree cells of
    latitude and longitude that their window covers, and events are joined on
    (day, band, cell): an exact equi-join.  Windows that reach near a pole
    cover all longitudes.
    """
    D = 86_400_000
    ok = (F.col("timestamp").isNotNull() & (F.col("timestamp") != 0) & classify.is_number("magnitude")
          & classify.is_number("latitude") & classify.is_number("longitude"))
    ev = stored.filter(ok).select("id", "magnitude", "timestamp", "latitude", "longitude")
    m = F.col("magnitude")
    main = (ev.filter(m >= min_magnitude)
            .withColumn("window_km", F.pow(F.lit(10.0), 0.1238 * m + 0.983))
            .withColumn("window_days", F.when(m >= 6.5, F.pow(F.lit(10.0), 0.032 * m + 2.7389))
                        .otherwise(F.pow(F.lit(10.0), 0.5409 * m - 0.547)))
            .withColumn("t_end", F.col("timestamp") + F.floor(F.col("window_days") * D).cast("long")))
    dlat = F.col("window_km") / KM_PER_DEGREE * (1 + 1e-9)
    reach = F.abs("latitude") + dlat
    dlon = F.when(reach < 89, F.least(dlat / F.cos(F.radians(reach)), F.lit(180.0))).otherwise(180.0)
    around = F.array_distinct(F.transform(F.sequence(F.floor(F.col("longitude") - dlon), F.floor(F.col("longitude") + dlon)), _cell))
    # Windows reach years ahead; days past the latest event hold nothing to join.
    last_day = F.floor(ev.agg(F.max("timestamp")).scalar() / D)
    keyed = main.select(
        F.col("id").alias("main_id"), F.col("magnitude").alias("main_mag"), F.col("timestamp").alias("main_ts"),
        F.col("latitude").alias("main_lat"), F.col("longitude").alias("main_lon"), "window_km", "t_end",
        F.explode(F.sequence(F.floor(F.col("timestamp") / D),
                             F.least(F.floor(F.col("t_end") / D), last_day))).alias("day"),
        F.explode(F.sequence(F.floor(F.col("latitude") - dlat), F.floor(F.col("latitude") + dlat))).alias("band"),
        F.explode(around).alias("cell"))
    events = ev.select("id", "magnitude", "timestamp", "latitude", "longitude",
                       F.floor(F.col("timestamp") / D).alias("day"), F.floor("latitude").alias("band"), _cell(F.floor("longitude")).alias("cell"))
    hits = (keyed.join(events, ["day", "band", "cell"])
            .filter((F.col("timestamp") > F.col("main_ts")) & (F.col("timestamp") <= F.col("t_end"))
                    & (F.col("magnitude") < F.col("main_mag"))
                    & (haversine_km(F.col("main_lat"), F.col("main_lon"), F.col("latitude"), F.col("longitude"))
                       <= F.col("window_km"))))
    per_main = hits.groupBy("main_id").agg(F.count(F.lit(1)).alias("aftershocks"),
                                          F.max("magnitude").alias("max_aftershock_magnitude"))
    return (main.join(per_main, main["id"] == per_main["main_id"], "left")
            .select("id", "magnitude", "timestamp", "window_km", "window_days",
                    F.coalesce("aftershocks", F.lit(0)).cast("long").alias("aftershocks"),
                    "max_aftershock_magnitude"))
