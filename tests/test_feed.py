"""Flattening, rejects, poll counts and the cursor on snapshots built here.

All feed bodies below are made up for the tests.
"""

from __future__ import annotations

import json

import pytest
from seismiq.operators import feed
from seismiq.schema import SNAPSHOT_SCHEMA


def snap(spark, rows):
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


def body(*features, extra=None) -> str:
    doc = {"type": "FeatureCollection", "metadata": {"status": 200}, "features": list(features)}
    if extra:
        doc.update(extra)
    return json.dumps(doc)


FULL = {"type": "Feature", "id": "xx001",
        "geometry": {"type": "Point", "coordinates": [-120.5, 36.25, 70.0]},
        "properties": {"mag": 4.0, "place": "10 km N of Example", "time": 1704067200999, "magType": "ml",
                       "nst": 12, "gap": 80.0, "dmin": 0.05, "rms": 0.12, "net": "xx",
                       "updated": 1704067260000, "tz": None, "url": "https://example.org/xx001",
                       "detail": "https://example.org/xx001.json", "felt": None, "cdi": None, "mmi": None,
                       "alert": None, "status": "automatic", "tsunami": 0, "sig": 246, "ids": ",xx001,",
                       "sources": ",xx,", "types": ",origin,", "type": "earthquake"}}


def flat_rows(spark, features):
    df = feed.flatten_features(snap(spark, [("f", 1, 1000, 200, body(*features))]))
    return [r.asDict() for r in df.orderBy("position").collect()]


def test_full_feature(spark):
    [r] = flat_rows(spark, [FULL])
    assert r["id"] == "xx001" and r["magnitude"] == 4.0 and r["depth"] == 70.0
    assert r["updated"] == "1704067260000" and r["tz"] == "None" and r["felt"] is None
    assert r["event_type"] == "earthquake" and r["mag_type"] == "ml" and r["timestamp"] == 1704067200999


def test_empty_feature_takes_defaults(spark):
    [r] = flat_rows(spark, [{}])
    assert r["id"] == "" and r["magnitude"] == 0.0 and r["place"] == "" and r["timestamp"] == 0
    assert (r["longitude"], r["latitude"], r["depth"]) == (0.0, 0.0, 0.0)
    assert r["nst"] == 0 and r["updated"] == "" and r["tz"] == ""


@pytest.mark.parametrize("props, field, expected", [
    ({}, "magnitude", 0.0), ({"mag": None}, "magnitude", None), ({"mag": 3}, "magnitude", 3.0),
    ({"mag": "1.5"}, "magnitude", None), ({"nst": 2.5}, "nst", None), ({"nst": 3000000000}, "nst", None),
    ({}, "tz", ""), ({"tz": None}, "tz", "None"), ({"tz": -480}, "tz", "-480"),
    ({"place": 5}, "place", None), ({"type": "quarry blast"}, "event_type", "quarry blast"),
])
def test_absent_null_and_mistyped(spark, props, field, expected):
    [r] = flat_rows(spark, [{"id": "a", "properties": props}])
    assert r[field] == expected


@pytest.mark.parametrize("geometry, expected", [
    (None, (0.0, 0.0, 0.0)), ({"coordinates": []}, (0.0, 0.0, 0.0)),
    ({"coordinates": [1, 2]}, (1.0, 2.0, 0.0)), ({"coordinates": [1, 2, None]}, (1.0, 2.0, None)),
])
def test_coordinates(spark, geometry, expected):
    f = {"id": "a", "properties": {}}
    if geometry is not None:
        f["geometry"] = geometry
    [r] = flat_rows(spark, [f])
    assert (r["longitude"], r["latitude"], r["depth"]) == expected


def test_rejects_and_kinds(spark):
    feats = [{"id": "ok"}, "bare", {"id": "p", "properties": None}, {"id": "g", "geometry": None},
             {"id": "c", "geometry": {"coordinates": None}}, {"id": 7}, {"id": 0}, {"id": False},
             {"id": []}, {}, 3, None]
    s = snap(spark, [("f", 1, 1000, 200, body(*feats))])
    rej = {r.position: (r.reason, r.id) for r in feed.feature_rejects(s).collect()}
    assert rej == {1: ("not_object", None), 2: ("null_properties", '"p"'), 3: ("null_geometry", '"g"'),
                   4: ("null_coordinates", '"c"'), 5: ("bad_id", "7"), 10: ("not_object", None),
                   11: ("not_object", None)}
    kinds = {r.position: r.kind for r in feed.feature_explode(s).collect()}
    assert kinds[1] == "string" and kinds[10] == "number" and kinds[11] == "null" and kinds[0] == "object"
    flat = {r.position: r.id for r in feed.flatten_features(s).collect()}
    assert {reason for reason, _ in rej.values()} <= set(feed.REJECT_REASONS)
    assert sorted(flat) == [0, 6, 7, 8, 9]
    assert flat[6] is None and flat[9] == ""


def test_failed_and_unusable_polls_give_no_features(spark):
    s = snap(spark, [
        ("f", 1, 1000, None, None), ("f", 2, 2000, 503, "<html>busy</html>"),
        ("f", 3, 3000, 200, '{"features": [{"id": "x"'), ("f", 4, 4000, 200, '{"features": null}'),
        ("f", 5, 5000, 200, '{"metadata": {}}'), ("f", 6, 6000, 200, body()),
        ("f", 7, 7000, 200, body({"id": "a"}, {"id": "a"})), ("f", 7, 7000, 200, body({"id": "a"}, {"id": "a"})),
    ])
    counts = {r.poll_seq: (r.fetch_ok, r.features_fetched, r.rejected, r.events_produced)
              for r in feed.poll_counts(s).collect()}
    assert counts == {1: (False, 0, 0, 0), 2: (False, 0, 0, 0), 3: (False, 0, 0, 0), 4: (True, 0, 0, 0),
                      5: (True, 0, 0, 0), 6: (True, 0, 0, 0), 7: (True, 2, 0, 2)}
    assert feed.flatten_features(s).count() == 2


def test_feed_health(spark):
    feeds = spark.createDataFrame([("f", "file:///x", 1, None, None, 60, 30), ("g", "file:///y", 1, None, None, 60, 30)],
                                  "feed string, url string, window_hours int, min_magnitude double, "
                                  "net_filter string, poll_seconds int, timeout_seconds int")
    s = snap(spark, [("f", 1, 1000, None, None), ("f", 2, 5000, 200, '{"features": null}'),
                     ("f", 4, 6000, 200, body()), ("f", 4, 6000, 200, body())])
    rows = {r.feed: r.asDict() for r in feed.feed_health(feeds, s).collect()}
    assert rows["f"] == {"feed": "f", "polls": 3, "failed": 1, "unusable": 1, "empty": 1,
                         "duplicate_rows": 1, "max_gap_ms": 4000}
    assert rows["g"] == {"feed": "g", "polls": 0, "failed": 0, "unusable": 0, "empty": 0,
                         "duplicate_rows": 0, "max_gap_ms": None}


def _event(i, t):
    f = {"id": i, "properties": {"time": t}}
    if t is None:
        f["properties"]["time"] = None
    return f


def test_poll_cursor(spark):
    s = snap(spark, [
        ("f", 1, 1000, 200, body(_event("a", 500), _event("n", None))),
        ("f", 2, 2000, 200, body(_event("a", 500), _event("n", None), _event("b", 999), _event("c", 1000))),
        ("f", 3, 3000, None, None),
        ("f", 4, 4000, 200, body(_event("d", 2500))),
        ("f", 5, 5000, 200, body(_event("d", 2500))),
    ])
    kept = sorted((r.poll_seq, r.id, r.cursor_ms) for r in feed.poll_cursor_filter(s).collect())
    assert kept == [(1, "a", None), (1, "n", None), (2, "c", 1000), (4, "d", 2000)]
    lost = {r.id: r.appearances for r in feed.cursor_lost_events(s).collect()}
    assert lost == {"b": 1}


def test_cursor_scan_crosses_buckets(spark, monkeypatch):
    monkeypatch.setattr(feed, "POLL_BUCKET", 2)
    s = snap(spark, [("f", i, i * 1000, 200, body(_event(f"e{i}", i * 1000 - 1))) for i in range(1, 8)]
             + [("f", 8, 8000, None, None), ("f", 9, 9000, 200, body(_event("late", 7000)))])
    cursors = {r.poll_seq: r.cursor_ms for r in feed.poll_cursors(feed.poll_counts(s)).collect()}
    assert cursors == {1: None, 2: 1000, 3: 2000, 4: 3000, 5: 4000, 6: 5000, 7: 6000, 8: 7000, 9: 7000}


def test_messages_round_trip(spark):
    s = snap(spark, [("f", 1, 1000, 200, body(FULL, {}))])
    msgs = feed.to_messages(feed.flatten_features(s)).orderBy("position").collect()
    assert bytes(msgs[0].key) == b"xx001" and msgs[1].key is None
    v = json.loads(bytes(msgs[0].value).decode())
    assert len(v) == 28
    assert v["timestamp"] == 1704067200999 and isinstance(v["nst"], int) and v["felt"] is None
    assert v["tz"] == "None" and v["updated"] == "1704067260000"
    # The consumer's decoder reads back what the producer wrote.
    from seismiq.functions import codec
    back = spark.createDataFrame([(bytes(m.value),) for m in msgs], "value binary") \
        .select(codec.decode_value("value").alias("d")).select("d.*").collect()
    assert back[0]["id"] == "xx001" and back[0]["magnitude"] == 4.0 and back[1]["id"] == ""
