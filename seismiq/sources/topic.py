"""The topic as a source and a sink.

Messages are (key, value) pairs.  On a cluster the topic is Kafka, through
Spark's own Kafka source and sink; anywhere else (tests, replays, archives)
it is a folder of envelope files with the same columns the Kafka source
delivers, so the consumer code cannot tell the two apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismiq.schema import ENVELOPE_SCHEMA
from seismiq.sources.tables import path_exists

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]


def write_messages(messages: DataFrame, target: str, fmt: str = "parquet", topic: str = "seismic.events",
                   options: dict[str, str] | None = None) -> None:
    """Publishes key/value messages.

    fmt "kafka": one record per row to ``topic`` (``options`` carry
    ``kafka.bootstrap.servers`` and producer settings).  Otherwise the rows
    are appended to the envelope folder ``target`` with the columns a topic
    source would deliver; offsets continue from the folder's greatest one,
    so every message of every write has its own, and the broker time is the
    write time.
    """
    if fmt == "kafka":
        (messages.select("key", "value").write.format("kafka")
         .option("topic", topic).options(**(options or {})).save())
        return
    spark = messages.sparkSession
    last = spark.read.schema(ENVELOPE_SCHEMA).parquet(target).agg(F.max("offset")).first()[0] if path_exists(spark, target) else None
    env = messages.select(
        "key", "value", F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        (F.monotonically_increasing_id() + (0 if last is None else last + 1)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"))
    env.select(*ENVELOPE_COLUMNS).write.mode("append").parquet(target)


def read_messages(spark: SparkSession, source: str, fmt: str = "parquet", topic: str = "seismic.events",
                  options: dict[str, str] | None = None) -> DataFrame:
    """The topic's records as a batch: Kafka from the earliest offsets, or an envelope folder."""
    if fmt == "kafka":
        return (spark.read.format("kafka").option("subscribe", topic)
                .option("startingOffsets", "earliest").options(**(options or {})).load()
                .select(*ENVELOPE_COLUMNS))
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(source)


def stream_messages(spark: SparkSession, source: str, fmt: str = "parquet", topic: str = "seismic.events",
                    starting_offsets: str = "latest", options: dict[str, str] | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream: Kafka subscribed from ``starting_offsets``, or new envelope files."""
    if fmt == "kafka":
        return (spark.readStream.format("kafka").option("subscribe", topic)
                .option("startingOffsets", starting_offsets).options(**(options or {})).load()
                .select(*ENVELOPE_COLUMNS))
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)
