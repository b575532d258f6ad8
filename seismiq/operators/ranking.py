"""Order-dependent helpers that stay parallel on skewed keys.

``global_rank`` numbers the rows of a whole frame in a sort order without
funnelling them into one task.  ``last_value_before`` carries the latest
non-null value forward within a key (a prefix scan) in two levels: inside
fixed-width buckets of the order column, then across the much smaller table
of per-bucket results, so a key holding a large share of the rows is still
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """df with a 1-based rank in the given order, computed without a global window.

    The frame is range-partitioned and sorted once, tagged with its position
    inside each partition and checkpointed so the layout is fixed.  The row
    count of each partition (one number per partition) then gives each
    partition's offset.
    """
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    pid = F.shiftright("_mid", _ROW_BITS)
    counts = {int(r["p"]): int(r["n"]) for r in
              tagged.groupBy(pid.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = {}, 0
    for p in sorted(counts):
        offsets[p] = running
        running += counts[p]
    if not offsets:
        return tagged.withColumn(name, F.lit(None).cast("int")).drop("_mid")
    offset_map = F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))])
    local = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (tagged.withColumn(name, (F.element_at(offset_map, pid) + local + 1).cast("int"))
            .drop("_mid"))


def last_value_before(df: DataFrame, keys: list[str], order: list[str], value: str, out: str,
                      bucket_width: int, include_current: bool = False) -> DataFrame:
    """Adds ``out``: the latest non-null ``value`` of an earlier row of the same key.

    Rows are ordered by the columns ``order`` (unique within a key), the first
    of which is numeric.  With include_current the row itself counts.  Buckets
    of ``bucket_width`` units of the first order column bound the rows any one
    window task holds.
    """
    bucket = F.floor(F.col(order[0]) / bucket_width).cast("long")
    d = df.withColumn("_bucket", bucket)
    upper = 0 if include_current else -1
    w_in = (Window.partitionBy(*keys, "_bucket").orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, upper))
    d = d.withColumn("_within", F.last(value, ignorenulls=True).over(w_in))
    has = F.col(value).isNotNull()
    per_bucket = (d.groupBy(*keys, "_bucket")
                  .agg(F.max_by(F.when(has, F.col(value)), F.when(has, F.struct(*order))).alias("_last")))
    w_b = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.withColumn("_carry", F.last("_last", ignorenulls=True).over(w_b)) \
        .select(*[F.col(k).alias("_k_" + k) for k in keys], F.col("_bucket").alias("_k_bucket"), "_carry")
    # Null-safe join so that null keys form their own group.
    cond = [F.col(k).eqNullSafe(F.col("_k_" + k)) for k in keys] + [F.col("_bucket") == F.col("_k_bucket")]
    joined = d.join(carry, cond, "left").drop(*["_k_" + k for k in keys], "_k_bucket")
    return (joined.withColumn(out, F.coalesce(F.col("_within"), F.col("_carry")))
            .drop("_bucket", "_within", "_carry"))
