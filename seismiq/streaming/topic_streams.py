"""Checkpointed aggregates over the topic, maintained as streams.

Every stream reads the topic records in any split into micro-batches, drops
repeated copies of a record (state keyed by topic, partition and offset) and
keeps a per-key aggregate in the state store.  Late records are never
dropped: no watermark bounds the state, so a record delivered days late still
counts.  Each micro-batch's updated rows go to an ``UpdateLog``; the result
is the latest row per key, folded further where the figure needs it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismiq.functions import classify
from seismiq.operators import messages
from seismiq.streaming.sinks import UpdateLog


def deduped_records(stream: DataFrame) -> DataFrame:
    """Decoded records of a topic stream, each (topic, partition, offset) once."""
    return messages.decode(stream.dropDuplicates(list(messages.RECORD_KEY)))


def start_update_stream(agg: DataFrame, log: UpdateLog, checkpoint: str, trigger: dict,
                        name: str | None = None, extra=None):
    """Starts an update-mode aggregation writing each micro-batch to the log."""
    def write(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)
        if extra is not None:
            extra(batch, batch_id)

    w = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    if name:
        w = w.queryName(name)
    return w.trigger(**trigger).start()


# ---------------------------------------------------------------- aggregates

def first_seen_agg(records: DataFrame) -> DataFrame:
    return (records.filter(messages.has_id("id")).groupBy("id")
            .agg(F.min("kafka_timestamp").alias("first_seen"),
                 F.max("kafka_timestamp").alias("last_seen"),
                 F.count(F.lit(1)).alias("records")))



def hourly_id_agg(records: DataFrame) -> DataFrame:
    """Records per (event hour, id); distinct ids per hour are counted on read."""
    return (records.filter(messages.has_id("id") & F.col("timestamp").isNotNull())
            .groupBy(classify.event_hour("timestamp").alias("hour"), "id")
            .agg(F.count(F.lit(1)).alias("records")))


def hourly_result(log: UpdateLog) -> DataFrame | None:
    latest = log.latest()
    if latest is None:
        return None
    return latest.groupBy("hour").agg(F.count(F.lit(1)).alias("events"),
                                      F.sum("records").cast("long").alias("records"))


def late_agg(records: DataFrame, late_1h_ms: int = 3_600_000, late_1d_ms: int = 86_400_000) -> DataFrame:
    delay_ms = F.unix_millis("kafka_timestamp") - F.col("timestamp")
    has_t = F.col("timestamp").isNotNull()
    return (records.groupBy(classify.hour_start("kafka_timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(has_t & (delay_ms > late_1h_ms)).alias("late_1h"),
                 F.count_if(has_t & (delay_ms > late_1d_ms)).alias("late_1d")))


def summary_id_agg(records: DataFrame) -> DataFrame:
    """Per id (null and '' included as their own keys): records and magnitude partials."""
    m = classify.number_or_null("magnitude")
    return (records.groupBy("id")
            .agg(F.count(F.lit(1)).alias("records"), F.sum(m).alias("mag_sum"),
                 F.count(m).alias("mag_n"), F.max(m).alias("mag_max")))


def summary_result(log: UpdateLog) -> DataFrame | None:
    latest = log.latest()
    if latest is None:
        return None
    return latest.agg(F.sum("records").cast("long").alias("records"),
                      F.count_if(messages.has_id("id")).alias("events"),
                      F.try_divide(F.sum("mag_sum"), F.sum("mag_n")).alias("avg_magnitude"),
                      F.max("mag_max").alias("max_magnitude"))


def is_severe(strong: float = 6.0) -> Column:
    m = F.col("magnitude")
    return (((m >= strong) & ~F.isnan(m)) | (F.col("tsunami") == 1)
            | F.col("alert").isin("orange", "red"))


def severe_agg(records: DataFrame) -> DataFrame:
    order = F.struct("kafka_timestamp", "partition", "offset")
    return (records.filter(messages.has_id("id") & F.coalesce(is_severe(), F.lit(False)))
            .groupBy("id")
            .agg(F.min_by(F.struct("kafka_timestamp", "magnitude", "alert", "tsunami"), order).alias("_f"),
                 F.count(F.lit(1)).alias("severe_records"))
            .select("id", F.col("_f.kafka_timestamp").alias("first_severe"), F.col("_f.magnitude").alias("magnitude"),
                    F.col("_f.alert").alias("alert"), F.col("_f.tsunami").alias("tsunami"), "severe_records"))
