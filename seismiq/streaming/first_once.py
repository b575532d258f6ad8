"""The consumer with the store-once rule kept in streaming state.

This is the consumer for continuous operation against a large table: small
micro-batches, each touching few ids.  Backfills of a whole archive in a few
large batches are cheaper with ``streaming.jobs.start_consumer``, whose
per-batch check is one semi-join against the stored ids.

Each event id has one state entry, "already stored", kept in the state store
(RocksDB on a cluster).  The ids of the table the stream starts from are
loaded once as the initial state, so a micro-batch only looks up the ids it
carries instead of scanning every stored id.  For an id not yet stored, the
first of its records in the batch (broker time, partition, offset) is emitted
and the id is marked; later records of that id are dropped, in this batch
and in every later one, across restarts.

Only the id, the arrival order and the record as JSON text pass through the
Python processor; the record is rebuilt from the JSON on the JVM side, so
NaN and microsecond timestamps survive unchanged.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from seismiq.operators import messages, store
from seismiq.schema import EVENT_TABLE_SCHEMA

try:
    # Ship the processor by value, so executors need not have the package installed.
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass

_JSON = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "allowNonNumericNumbers": "true",
         "ignoreNullFields": "false"}
_ROW_COLUMNS = [f.name for f in EVENT_TABLE_SCHEMA.fields if f.name not in ("id", "created_at")]
_ROW_SCHEMA = T.StructType([f for f in EVENT_TABLE_SCHEMA.fields if f.name in _ROW_COLUMNS])
OUTPUT_SCHEMA = "id string, row string"


class FirstRecordOnce(StatefulProcessor):
    """Emits an id's first record once, the first time the id is seen."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.stored = handle.getValueState("stored", T.StructType([T.StructField("s", T.BooleanType())]))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        if self.stored.exists():
            return
        best = None
        for pdf in rows:
            first = pdf.sort_values(["t", "p", "o"], kind="stable").head(1)
            if best is None or tuple(first[["t", "p", "o"]].iloc[0]) < tuple(best[["t", "p", "o"]].iloc[0]):
                best = first
        if best is not None:
            self.stored.update((True,))
            yield best[["id", "row"]]

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self.stored.update((True,))

    def close(self) -> None:
        pass


def new_first_records(valid: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """For a stream of valid enriched records: each id's first record, once, as (id, row JSON)."""
    keyed = valid.select(
        "id", F.unix_micros("kafka_timestamp").alias("t"), F.col("partition").alias("p"),
        F.col("offset").alias("o"), F.to_json(F.struct(*_ROW_COLUMNS), _JSON).alias("row"))
    return keyed.groupBy("id").transformWithStateInPandas(
        statefulProcessor=FirstRecordOnce(), outputStructType=OUTPUT_SCHEMA, outputMode="Append",
        timeMode="None", initialState=stored_ids.select("id").groupBy("id"))


def rebuild(firsts: DataFrame) -> DataFrame:
    """(id, row JSON) back to the event-table columns."""
    parsed = firsts.select("id", F.from_json("row", _ROW_SCHEMA, _JSON).alias("_r"))
    return parsed.select("id", *[F.col("_r")[c].alias(c) for c in _ROW_COLUMNS])


def start_state_consumer(spark: SparkSession, stream: DataFrame, table: store.EventTable, stored_ids: DataFrame,
                         checkpoint: str, trigger: dict, wait: bool = True):
    """Appends each valid id's first record once, with refusals quarantined by a second query.

    Returns the two queries (appends, refusals).  The per-id state needs the
    RocksDB state store (``seismiq.session.build_session`` selects it).
    """
    if "RocksDB" not in spark.conf.get("spark.sql.streaming.stateStore.providerClass", ""):
        raise ValueError("the state consumer needs spark.sql.streaming.stateStore.providerClass="
                         "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    enriched = messages.enrich(stream, dedupe=False)
    tagged = enriched.withColumn("reasons", messages.refusal_reasons(enriched))
    valid = tagged.filter(F.size("reasons") == 0).drop("reasons")
    refused = tagged.filter(F.size("reasons") > 0)

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = rebuild(batch).withColumn("created_at", F.current_timestamp())
        store.conform(rows, EVENT_TABLE_SCHEMA).write.mode("overwrite").parquet(table.batch_path(batch_id))

    def quarantine(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table.rejects_path(batch_id))

    q1 = (new_first_records(valid, stored_ids).writeStream.outputMode("append")
          .option("checkpointLocation", f"{checkpoint}/appends").foreachBatch(append).trigger(**trigger).start())
    q2 = (refused.writeStream.outputMode("append").option("checkpointLocation", f"{checkpoint}/refusals")
          .foreachBatch(quarantine).trigger(**trigger).start())
    if wait:
        for q in (q1, q2):
            q.awaitTermination()
            if q.exception() is not None:
                raise q.exception()
    return q1, q2
