"""Where each event id is present: feed archive, topic, event table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismiq.operators import feed, messages


def reconcile_ids(snapshots: DataFrame, envelopes: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per id in any of the three sets, with a membership flag per set.

    The three id lists are tagged and unioned, then grouped once: one shuffle
    with map-side reduction instead of two full outer joins.
    """
    in_feed = feed.flatten_features(snapshots).select("id", F.lit(1).alias("src"))
    in_topic = messages.decoded_records(envelopes).select("id", F.lit(2).alias("src"))
    in_store = stored.select("id", F.lit(3).alias("src"))
    ids = in_feed.unionByName(in_topic).unionByName(in_store).filter(messages.has_id("id"))
    return ids.groupBy("id").agg(
        F.max(F.col("src") == 1).alias("in_feed"),
        F.max(F.col("src") == 2).alias("in_topic"),
        F.max(F.col("src") == 3).alias("in_store"))
