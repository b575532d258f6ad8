"""Whole jobs: producer outputs, URL fetching, the cursor stream, live views, the alert model.

Feed documents written to disk below are made up for the tests.
"""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from seismiq.operators import feed
from seismiq.operators.producer import produce_messages
from seismiq.session import run_folder
from seismiq.sources.feed_url import fetch_feeds
from seismiq.sources.tables import read_table
from tests.compare import normalise


def test_producer_writes_quarantine_and_poll_counts(spark, odd_tables):
    snaps = read_table(spark, odd_tables, "feed_snapshots")
    folder = run_folder(spark, "test_producer")
    msgs = produce_messages(spark, snaps, folder)
    counts = spark.read.parquet(f"{folder}/poll_counts")
    quarantine = spark.read.parquet(f"{folder}/quarantine")
    assert msgs.count() == counts.agg(F.sum("events_produced")).first()[0]
    assert quarantine.count() == counts.agg(F.sum("rejected")).first()[0] > 0
    assert set(quarantine.columns) >= {"feed", "poll_seq", "position", "reason", "feature"}
    with_cursor = produce_messages(spark, snaps, run_folder(spark, "test_producer"), cursor=True)
    assert with_cursor.count() == feed.poll_cursor_filter(snaps).count()


def test_fetch_feeds_from_files(spark):
    d = tempfile.mkdtemp(prefix="seismiq-feeds-")
    good = os.path.join(d, "good.geojson")
    with open(good, "w") as f:
        json.dump({"type": "FeatureCollection", "features": [{"id": "zz1", "properties": {"mag": 1.0}}]}, f)
    feeds = spark.createDataFrame(
        [("good", f"file://{good}", 1, None, None, 60, 5), ("missing", f"file://{d}/none.geojson", 1, None, None, 60, 5)],
        "feed string, url string, window_hours int, min_magnitude double, net_filter string, "
        "poll_seconds int, timeout_seconds int")
    rows = {r.feed: r for r in fetch_feeds(feeds, poll_seq=7).collect()}
    assert rows["good"].http_status == 200 and rows["good"].poll_seq == 7 and "zz1" in rows["good"].body
    assert rows["missing"].http_status is None and rows["missing"].body is None
    flat = feed.flatten_features(fetch_feeds(feeds, poll_seq=7)).collect()
    assert [(r.id, r.magnitude) for r in flat] == [("zz1", 1.0)]


def test_envelope_topic_round_trip(spark, small_tables):
    from seismiq.operators import messages
    from seismiq.sources import topic as topic_io
    flat = feed.flatten_features(read_table(spark, small_tables, "feed_snapshots"))
    target = run_folder(spark, "test_topic") + "/topic"
    topic_io.write_messages(feed.to_messages(flat), target)
    back = messages.enrich(topic_io.read_messages(spark, target))
    assert back.count() == flat.count()
    cols = [c for c in flat.columns if c not in ("feed", "poll_seq", "position")]
    assert normalise(back.select(*cols).collect()) == normalise(flat.select(*cols).collect())
    streamed = topic_io.stream_messages(spark, target, max_files_per_trigger=1)
    q = (messages.enrich(streamed, dedupe=False).writeStream.format("memory").queryName("topic_back")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    assert spark.table("topic_back").count() == flat.count()
