"""Input that must not be lost or stop a job: odd bodies, repeated writes, times in another unit, repeated runs."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from seismiq.operators import feed, messages, model
from seismiq.plans import analytics
from seismiq.schema import ENVELOPE_SCHEMA, SNAPSHOT_SCHEMA
from seismiq.session import run_folder
from seismiq.sources import topic

NOW = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)


def test_bodies_are_judged_by_what_they_parse_to(spark):
    one = '{"features": [{"id": "aa1", "properties": {"mag": 1.0}}]}'
    bodies = ["\n\t" + one, '{"x": 1, "x": 2, ' + one[1:], "[1]", '"text"', "{broken"]
    snaps = spark.createDataFrame([("f", i, i, 200, b) for i, b in enumerate(bodies)], SNAPSHOT_SCHEMA)
    assert {r.poll_seq: r.fetch_ok for r in feed.poll_counts(snaps).collect()} == {0: True, 1: True, 2: False, 3: False, 4: False}
    assert [r.id for r in feed.flatten_features(snaps.unionByName(snaps)).orderBy("poll_seq").collect()] == ["aa1", "aa1"]


def test_bodies_stay_out_of_the_shuffle(spark, small_tables):
    from seismiq.sources.tables import read_table
    plan = feed.poll_cursor_filter(read_table(spark, small_tables, "feed_snapshots"))._jdf.queryExecution().optimizedPlan().toString()
    for line in plan.split("\n"):
        if "Aggregate" in line:
            assert "body#" not in line and "features#" not in line


def test_range_scan_has_only_the_bounds_given(spark, small_tables):
    stored = spark.read.parquet(f"{small_tables}/stored_quakes.parquet")
    middle = stored.filter("timestamp > 0").agg(F.percentile_approx("timestamp", 0.5)).first()[0]
    assert analytics.range_scan(spark, small_tables, t_from=middle).count() == stored.filter(F.col("timestamp") >= middle).count()
    assert analytics.range_scan(spark, small_tables).count() == stored.count()


def test_every_write_to_the_topic_keeps_its_messages(spark):
    target = run_folder(spark, "test_writes") + "/topic"
    for i in range(2):
        topic.write_messages(spark.createDataFrame([(b"k", json.dumps({"id": f"w{i}"}).encode())], "key binary, value binary"), target)
    assert sorted(r.id for r in messages.enrich(topic.read_messages(spark, target)).collect()) == ["w0", "w1"]


@pytest.mark.parametrize("timestamp", [1_741_000_000_000_000_000, 1_741_000_000_000_000, -(2 ** 63) + 1, 2 ** 63 - 1])
def test_times_in_another_unit_give_null(spark, timestamp):
    value = json.dumps({"id": "aa1", "timestamp": timestamp}).encode()
    records = spark.createDataFrame([(b"aa1", value, "t", 0, 0, NOW, 0)], ENVELOPE_SCHEMA)
    row = messages.enrich(records).collect()[0]
    assert row.timestamp == timestamp and row.event_datetime is None
    assert messages.delivery_lag_percentiles(records).collect()[0].records == 1


def test_alert_model_learns_rare_levels(spark):
    rng = random.Random(5)
    rows = [(f"e{i}", m, 10.0, int(100 * m), 0, "red" if m > 6.5 else "green") for i in range(600) for m in [7.0 if i % 20 == 0 else rng.uniform(1, 6)]]
    examples = spark.createDataFrame(rows, "id string, magnitude double, depth double, sig int, felt int, label string")
    fitted, labels = model.train(examples.filter("id < 'e5'"))
    test = examples.filter("id >= 'e5'")
    right = model.predict(fitted, labels, test.drop("label")).join(test.select("id", "label"), "id").filter("predicted_alert = label").count()
    assert right > test.filter("label = 'green'").count()
