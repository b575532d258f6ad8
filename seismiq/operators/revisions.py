"""The event table by latest revision, kept in id buckets so that a merge rewrites few of them.

``manifest/<n>.json`` names the folder that holds each bucket's rows.  A merge
writes new folders for the buckets it changes and then publishes the next
manifest in one rename.  Readers follow the newest manifest, so they see a
merge wholly or not at all, and folders that a merge leaves alone stay as they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seismiq.functions import classify
from seismiq.operators import messages
from seismiq.schema import EVENT_COLUMNS, STORED_COLUMNS, STORED_SCHEMA
from seismiq.sources import manifest
from seismiq.sources.tables import list_children

BUCKET_ROWS = 1_000_000
LEAST_BUCKETS = 16

# Beside an event's columns: whether its id, and whether this very revision, was there before any merge; and the record that brought it.
MERGED_SCHEMA = T.StructType([
    *STORED_SCHEMA.fields, T.StructField("seeded", T.BooleanType()), T.StructField("seed_revision", T.BooleanType()),
    T.StructField("kafka_timestamp", T.TimestampType()), T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())])


def revision_rank() -> Column:
    """Orders an id's candidates: integer revision, then rows of the first table, then the latest record."""
    revision = classify.revision_number("updated")
    return F.struct(revision.isNotNull().alias("numbered"), F.coalesce(revision, F.lit(0).cast("long")).alias("revision"),
                    "seed_revision", "kafka_timestamp", "partition", "offset")


class RevisionTable:
    """One row per event id, its newest revision.  One writer at a time; any number of readers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    # -- manifest
    def version(self) -> int | None:
        """The number of the newest manifest; None before the table is created."""
        return manifest.newest(self.spark, self.path)

    def folders(self, version: int | None = None) -> list[str | None]:
        """Each bucket's folder, None for an empty bucket."""
        version = self.version() if version is None else version
        if version is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return manifest.read(self.spark, self.path, version)

    def _publish(self, folders: list[str | None]) -> None:
        version = self.version()
        manifest.publish(self.spark, self.path, 0 if version is None else version + 1, folders)

    # -- reads
    def _rows(self, folders: list[str | None]) -> DataFrame:
        paths = [f"{self.path}/{f}" for f in folders if f]
        return self.spark.read.schema(MERGED_SCHEMA).parquet(*paths) if paths else self.spark.createDataFrame([], MERGED_SCHEMA)

    def read(self, version: int | None = None) -> DataFrame:
        """The 28 event fields and the insert time, as of the newest or an earlier version."""
        return self._rows(self.folders(version)).select(*STORED_COLUMNS)

    # -- writes
    def _write(self, rows: DataFrame, buckets: int) -> dict[int, str]:
        """Writes rows to new folders, one for each bucket that has any; nobody reads them yet."""
        name = f"rows/{uuid.uuid4().hex}"
        (rows.withColumn("bucket", bucket_of(buckets)).repartition("bucket")
         .write.partitionBy("bucket").parquet(f"{self.path}/{name}"))
        return {int(f.removeprefix("bucket=")): f"{name}/{f}" for f in list_children(self.spark, f"{self.path}/{name}") if f.startswith("bucket=")}

    def create_if_missing(self, seed: DataFrame, buckets: int | None = None) -> "RevisionTable":
        """Starts the table as seed, one row per id; without a number of buckets they hold about a million rows each."""
        if self.version() is None:
            buckets = buckets or max(LEAST_BUCKETS, -(-seed.count() // BUCKET_ROWS))
            own = seed.select(*STORED_COLUMNS, F.lit(True).alias("seeded"), F.lit(True).alias("seed_revision"),
                              *[F.lit(None).cast(MERGED_SCHEMA[c].dataType).alias(c) for c in ("kafka_timestamp", "partition", "offset")])
            written = self._write(own, buckets)
            self._publish([written.get(b) for b in range(buckets)])
        return self

    def rebucket(self, buckets: int) -> None:
        """Deals the rows to another number of buckets, for a table that has outgrown its own."""
        written = self._write(self._rows(self.folders()), buckets)
        self._publish([written.get(b) for b in range(buckets)])

    def merge(self, records: DataFrame) -> list[int]:
        """Takes in decoded topic records and returns the buckets that it rewrote.

        Records that the event table refuses are left out.  Only records newer
        than what is stored change anything, so one that comes again, or a
        whole merge that is repeated, rewrites no bucket.
        """
        folders = self.folders()
        valid, _ = messages.split_refused(records)
        arrived = ["kafka_timestamp", "partition", "offset"]
        payload = [*[c for c in EVENT_COLUMNS if c != "id"], "seed_revision", *arrived]
        newest = (valid.withColumn("seed_revision", F.lit(False)).groupBy("id").agg(F.max_by(F.struct(*payload), revision_rank()).alias("row"))
                  .select("id", "row.*").withColumn("bucket", bucket_of(len(folders))).persist())
        better = None
        try:
            touched = [r.bucket for r in newest.select("bucket").distinct().collect()]
            stored = self._rows([folders[b] for b in touched]).select("id", "created_at", "seeded", revision_rank().alias("stored_rank"))
            better = (newest.withColumn("rank", revision_rank()).join(stored, "id", "left")
                      .filter(F.col("stored_rank").isNull() | (F.col("rank") > F.col("stored_rank")))
                      .withColumns({"created_at": F.when(F.col("stored_rank").isNull(), F.current_timestamp()).otherwise(F.col("created_at")),
                                    "seeded": F.coalesce("seeded", F.lit(False))})
                      .select(*MERGED_SCHEMA.names, "bucket").persist())
            changed = sorted(r.bucket for r in better.select("bucket").distinct().collect())
            if changed:
                others = self._rows([folders[b] for b in changed]).join(better.select("id"), "id", "left_anti")
                written = self._write(others.select(*MERGED_SCHEMA.names).unionByName(better.drop("bucket")), len(folders))
                self._publish([written[b] if b in written else folder for b, folder in enumerate(folders)])
            return changed
        finally:
            newest.unpersist()
            if better is not None:
                better.unpersist()

    def replaced(self, keep: int = 2) -> list[str]:
        """Folders that the newest keep versions no longer name; they can be deleted once no reader is older."""
        version = self.version()
        used = {f for v in range(max(version - keep + 1, 0), version + 1) for f in self.folders(v) if f}
        every = {f for v in range(version + 1) for f in self.folders(v) if f}
        return sorted(f"{self.path}/{f}" for f in every - used)


def bucket_of(buckets: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")
