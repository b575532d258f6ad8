"""The producer as one batch job over a set of snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seismiq.operators import feed

MESSAGE_COLUMNS = ["feed", "poll_seq", "position", "key", "value"]


def produce_messages(spark: SparkSession, snapshots: DataFrame, folder: str, cursor: bool = False,
                     sink_format: str = "parquet", sink_options: dict[str, str] | None = None) -> DataFrame:
    """Snapshots to keyed JSON messages, with rejects quarantined and poll counts recorded.

    Writes ``quarantine/`` (rejected features and their reason), ``poll_counts/``
    and the messages: to an envelope folder ``messages/`` by default, or to a
    topic with ``sink_format="kafka"`` and the producer options.  Returns the
    messages as written.
    """
    classified = feed.classified_features(snapshots).persist()
    feed.rejects_of(classified, with_feature=True).write.mode("overwrite").parquet(f"{folder}/quarantine")
    feed.poll_counts(snapshots).write.mode("overwrite").parquet(f"{folder}/poll_counts")
    flat = feed.flattened_of(classified)
    if cursor:
        flat = feed.with_cursor(flat, classified).filter("kept").drop("kept", "cursor_ms")
    msgs = feed.to_messages(flat)
    if sink_format == "kafka":
        from seismiq.sources.topic import write_messages
        # What is returned is what was sent, not a plan that would run the producer again.
        msgs = msgs.checkpoint()
        write_messages(msgs, "", fmt="kafka", options=sink_options)
        classified.unpersist()
        return msgs
    msgs.write.mode("overwrite").parquet(f"{folder}/messages")
    classified.unpersist()
    return spark.read.parquet(f"{folder}/messages").select(*MESSAGE_COLUMNS)
