"""Idempotent micro-batch sinks.

``UpdateLog`` stores the rows an update-mode aggregation emits: each
micro-batch writes its own ``batch=<id>`` folder in overwrite mode, so a
replayed batch replaces its first attempt, and readers take, per key, the row
of the latest batch.  Compaction rewrites the log into one folder.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seismiq.sources.tables import list_children, path_exists


class UpdateLog:
    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: StructType | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys
        self.schema = schema

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/batch={int(batch_id)}"

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.withColumn("_batch", F.lit(int(batch_id)).cast("long")) \
            .write.mode("overwrite").parquet(self.batch_path(batch_id))

    def batches(self) -> list[int]:
        out = []
        for name in list_children(self.spark, self.path):
            m = re.fullmatch(r"batch=(\d+)", name)
            if m and path_exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                out.append(int(m.group(1)))
        return sorted(out)

    def raw(self) -> DataFrame | None:
        paths = [self.batch_path(b) for b in self.batches()]
        if not paths:
            return None
        return self.spark.read.parquet(*paths)

    def latest(self) -> DataFrame | None:
        """Per key, the row written by the latest batch (a partial aggregate per key)."""
        raw = self.raw()
        if raw is None:
            return None
        value_cols = [c for c in raw.columns if c not in self.keys and c != "_batch"]
        latest = (raw.groupBy(*self.keys)
                  .agg(F.max_by(F.struct(*value_cols), F.col("_batch")).alias("_v")))
        return latest.select(*self.keys, *[F.col("_v")[c].alias(c) for c in value_cols])
