"""Shards of near equal size by sampled splitters.

Records are ordered by a hash of their text, so equal texts stand together.  A
sample in which large records are likelier gives the boundaries of many small
ranges; every record joins its range, and ranges that turn out overfull are
subdivided.  Exact sizes per range then say where each range begins in the
whole order, and a record's place in it decides its shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seismiq.session import run_folder

RANGE_ROWS = 200_000
SAMPLES_PER_RANGE = 50


def splitters(records: DataFrame, ranges: int) -> np.ndarray:
    """Boundaries of ranges of near equal size in the order of key, from a sample that favours large records.

    A record enters the sample with a probability in proportion to its size, so
    the sample's quantiles are quantiles of bytes.  About SAMPLES_PER_RANGE
    records a range reach the driver.
    """
    total = records.agg(F.sum("size")).first()[0] or 0
    chance = F.col("size") * (SAMPLES_PER_RANGE * ranges / max(total, 1))
    draw = F.pmod(F.xxhash64("key", "doc_id", F.lit("draw")), F.lit(1 << 30)) / (1 << 30)
    # A record larger than the step between samples counts as often as it covers one.
    picked = records.filter(draw < chance).select("key", F.greatest(F.lit(1.0), chance).alias("weight")).toPandas().sort_values("key")
    if picked.empty:
        return np.zeros(0, np.int64)
    reached = picked["weight"].cumsum().to_numpy()
    at = np.searchsorted(reached, reached[-1] * np.arange(1, ranges) / ranges)
    return np.unique(picked["key"].to_numpy()[at])


def place_in_ranges(records: DataFrame, ranges: int) -> DataFrame:
    """records with ``range`` and ``part``, both in the order of key.

    Where a range holds far more than its share, each text that fills a range
    alone gets parts of its own there, dealt by the hash of doc_id.  All other
    texts keep their copies together.  Such texts are fewer than the ranges.
    """
    bounds = records.sparkSession.sparkContext.broadcast(splitters(records, ranges))

    @F.pandas_udf("long")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds.value, key.to_numpy(), side="right"))

    placed = records.withColumn("range", range_of("key"))
    sizes = placed.groupBy("range").agg(F.count(F.lit(1)).alias("n"))
    fair = max((sizes.agg(F.sum("n")).first()[0] or 0) / ranges, 1)
    crowded = (placed.join(sizes.filter(F.col("n") > 2 * fair), "range", "left_semi").groupBy("key").agg(F.count(F.lit(1)).alias("n"))
               .filter(F.col("n") > fair).toPandas().sort_values("key"))
    if crowded.empty:
        return placed.withColumn("part", F.lit(0).cast("long"))
    parts = (crowded["n"] // fair + 1).to_numpy(np.int64)
    hot = records.sparkSession.sparkContext.broadcast((crowded["key"].to_numpy(), parts, np.concatenate([[0], np.cumsum(parts + 1)])))

    @F.pandas_udf("long")
    def part_of(key: pd.Series, tie: pd.Series) -> pd.Series:
        keys, parts, before = hot.value
        at = np.searchsorted(keys, key.to_numpy())
        own = np.minimum(at, len(keys) - 1)
        dealt = 1 + (tie.to_numpy() * parts[own] >> 31)
        return pd.Series(before[at] + np.where(keys[own] == key.to_numpy(), dealt, 0))

    return placed.withColumn("part", part_of("key", "tie"))


def shard_by_bytes(docs: DataFrame, shards: int = 24) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of docs.

    size is the text's UTF-8 bytes plus 8 (null: 8 alone).  Shards hold near
    equal bytes: each begins and ends within one record of its exact share.
    Slots count a shard's records from 0 without gaps.  Equal texts are
    neighbours, so a group of copies is cut only where a shard is full.
    Null ids and texts count like any other value; an empty table has no shards.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "sharding")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    docs.select("doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.xxhash64("text").alias("key"),
                F.pmod(F.xxhash64("doc_id"), F.lit(1 << 31)).alias("tie")).write.parquet(folder)
    records = spark.read.parquet(folder)
    n, total = records.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    placed = place_in_ranges(records, max(4 * shards, -(-n // RANGE_ROWS)))
    of_range = placed.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    begins = of_range.select("range", "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                             F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"))
    within = Window.partitionBy("range", "part").orderBy("part", "key", "tie", "doc_id", "size", "text_crc32").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("bytes_before") + F.sum("size").over(within) - F.col("size") / 2
    ordered = (placed.join(begins, ["range", "part"])
               .select("doc_id", "size", "text_crc32", F.least(F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int").alias("shard"),
                       (F.col("rows_before") + F.row_number().over(within) - 1).alias("place")))
    firsts = {r["shard"]: r["first"] for r in ordered.groupBy("shard").agg(F.min("place").alias("first")).collect()}
    if not firsts:
        return ordered.select("doc_id", "size", "text_crc32", "shard", F.col("place").alias("slot"))
    first = F.create_map(*[F.lit(x) for pair in firsts.items() for x in pair])[F.col("shard")]
    return ordered.select("doc_id", "size", "text_crc32", "shard", (F.col("place") - first).cast("long").alias("slot"))
