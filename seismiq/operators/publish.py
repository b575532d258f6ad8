"""The event table as GeoJSON feeds, in the form in which feeds are read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seismiq.functions.classify import MS_PER_HOUR, number_or_null
from seismiq.schema import EVENT_FIELDS

SETTINGS = ("window_hours", "min_magnitude", "net_filter")


def geojson_feature() -> Column:
    """An event as JSON text: one Point feature with every field at the path where feeds have it.

    Nulls are written, since an absent key reads as a default.  JSON has no NaN or infinity, so these become null.
    """
    def value(f) -> Column:
        if not isinstance(f.dtype, T.DoubleType):
            return F.col(f.name)
        return F.when(F.abs(number_or_null(f.name)) < float("inf"), F.col(f.name))

    place = [value(f) for f in EVENT_FIELDS if f.feed_path.startswith("$.geometry.coordinates")]
    properties = [value(f).alias(f.feed_path.removeprefix("$.properties.")) for f in EVENT_FIELDS if f.feed_path.startswith("$.properties.")]
    return F.to_json(F.struct(F.lit("Feature").alias("type"), "id", F.struct(*properties).alias("properties"),
                              F.struct(F.lit("Point").alias("type"), F.array(*place).alias("coordinates")).alias("geometry")),
                     {"ignoreNullFields": "false"})


def events_to_feeds(events: DataFrame, feeds: DataFrame, as_of: int | None = None) -> DataFrame:
    """(feed, events, body): each configured feed's document at the time as_of, in epoch ms (default: the latest event's).

    A feed holds the events of its window that reach its magnitude and come
    from its network; a filter that is null admits all.  Feeds with equal
    settings share one selection.  Events meet settings by network in an
    equi-join, so only a feed for all networks looks at all events of its window.
    """
    if as_of is None:
        as_of = events.agg(F.max("timestamp")).first()[0]
    now = F.lit(as_of).cast("long")
    wanted = feeds.select(*SETTINGS).distinct().select(*SETTINGS, F.col("net_filter").isNull().alias("any_net"), F.coalesce("net_filter", F.lit("")).alias("of_net"))
    widest = feeds.agg(F.max("window_hours")).first()[0] or 0
    recent = events.filter((F.col("timestamp") <= now) & (F.col("timestamp") >= now - widest * MS_PER_HOUR))
    keys = F.array(F.struct(F.lit(True).alias("any_net"), F.lit("").alias("of_net")), F.struct(F.lit(False).alias("any_net"), F.col("net").alias("of_net")))
    offered = recent.select("timestamp", number_or_null("magnitude").alias("reached"), geojson_feature().alias("feature"), F.inline(keys))
    chosen = (offered.join(wanted, ["any_net", "of_net"])
              .filter((F.col("timestamp") >= now - F.col("window_hours") * MS_PER_HOUR)
                      & (F.col("min_magnitude").isNull() | (F.col("reached") >= F.col("min_magnitude"))))
              .groupBy(*SETTINGS).agg(F.count(F.lit(1)).alias("events"), F.array_join(F.collect_list("feature"), ",").alias("features")))
    same = [feeds[c].eqNullSafe(chosen[c]) for c in SETTINGS]
    count = F.coalesce("events", F.lit(0).cast("long"))
    about = F.to_json(F.struct(now.alias("generated"), F.col("feed").alias("title"), count.alias("count")))
    return feeds.join(chosen, same, "left").select("feed", count.alias("events"), F.concat(
        F.lit('{"type":"FeatureCollection","metadata":'), about, F.lit(',"features":['), F.coalesce("features", F.lit("")), F.lit("]}")).alias("body"))
