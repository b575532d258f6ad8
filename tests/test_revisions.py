"""The continuous merge of newest revisions against the batch merge, with replays, restarts and failed writes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from seismiq.operators.revisions import RevisionTable
from seismiq.schema import EVENT_COLUMNS, STORED_SCHEMA
from tests.compare import normalise


def rows_of(df):
    return normalise(tuple(r) for r in df.select(*EVENT_COLUMNS).collect())


def record(event_id, updated, offset, place="x"):
    return (event_id, str(updated), place, offset)


def as_records(spark, rows):
    """Decoded records with all event fields; made up for the test."""
    given = spark.createDataFrame(rows, "id string, updated string, place string, offset long")
    rest = [F.lit(None).cast(f.dataType).alias(f.name) for f in STORED_SCHEMA.fields if f.name not in ("id", "updated", "place", "created_at")]
    return given.select("*", *rest, F.timestamp_seconds(F.col("offset")).alias("kafka_timestamp"), F.lit(0).alias("partition"))


def test_a_merge_rewrites_only_buckets_with_something_newer(spark, tmp_path):
    seed = as_records(spark, [record(f"ev{i}", 100, 0) for i in range(60)]).withColumn("created_at", F.lit(None).cast("timestamp"))
    table = RevisionTable(spark, str(tmp_path / "events")).create_if_missing(seed, buckets=8)
    before = table.folders()
    # An equal revision loses against the first table, an older one too, and text that is no number against any number.
    assert table.merge(as_records(spark, [record("ev1", 100, 5), record("ev2", 99, 6), record("ev3", "soon", 7), (None, "999", "x", 8)])) == []
    changed = table.merge(as_records(spark, [record("ev1", 101, 9, "new"), record("ev1", 101, 8, "older record")]))
    after = table.folders()
    assert len(changed) == 1 and [b for b in range(8) if before[b] != after[b]] == changed
    assert table.read().filter("id = 'ev1'").first().place == "new" and table.read().count() == 60
    assert table.read(version=0).filter("id = 'ev1'").first().place == "x"  # a reader of the old version is not disturbed
    # On an equal revision the later record wins, also over a merged one, whatever batch comes first.
    assert table.merge(as_records(spark, [record("ev1", 101, 7, "late")])) == []
    assert table.merge(as_records(spark, [record("ev1", 101, 10, "last")])) == changed
    assert [p.rsplit("/", 1)[-1] for p in table.replaced(keep=1)] == [f"bucket={changed[0]}"] * 2
    table.rebucket(3)
    assert len(table.folders()) == 3 and table.read().count() == 60 and table.read().filter("place = 'last'").count() == 1


def test_a_merge_that_fails_before_it_is_published_leaves_nothing(spark, tmp_path, monkeypatch):
    table = RevisionTable(spark, str(tmp_path / "events")).create_if_missing(spark.createDataFrame([], STORED_SCHEMA))
    batch = as_records(spark, [record("a", 1, 1), record("b", 1, 2)])
    with monkeypatch.context() as broken:
        broken.setattr(RevisionTable, "_publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.merge(batch)
    assert table.read().isEmpty()
    assert len(table.merge(batch)) in (1, 2) and table.read().count() == 2
