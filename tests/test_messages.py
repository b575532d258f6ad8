"""Decoding, validation and per-id views over topic records built here.

Payloads are made up for the tests, including deliberately malformed ones.
"""

from __future__ import annotations

import datetime as dt
import json
import random

from seismiq.operators import messages
from seismiq.schema import ENVELOPE_SCHEMA, EVENT_COLUMNS

T0 = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)


def rec(partition, offset, key, value, seconds=0):
    k = key.encode() if isinstance(key, str) else key
    v = value.encode() if isinstance(value, str) else value
    return (k, v, "t", partition, offset, T0 + dt.timedelta(seconds=seconds), 0)


def env(spark, rows):
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def ev(i, **kw):
    d = {"id": i, "magnitude": 1.0, "timestamp": 1740960000000, "updated": "1740960000000", "net": "xx"}
    d.update(kw)
    return json.dumps(d)


def test_decode_rules(spark):
    rows = [rec(0, 0, "a", '{"id": "a", "magnitude": 4, "nst": 3000000000, "place": 12, "zz": 1}'),
            rec(0, 1, "b", '{"id": "b", "magnitude": "1.5", "felt": 4}'),
            rec(0, 2, "c", '{"id": "c", "magnitude": NaN}'),
            rec(0, 3, None, "[1, 2]"), rec(0, 4, None, ""), rec(0, 5, None, None),
            rec(0, 6, "t", '{"id": "t", "trunc')]
    out = {r.offset: r for r in messages.enrich(env(spark, rows)).collect()}
    assert out[0].magnitude == 4.0 and out[0].nst is None and out[0].place == "12"
    assert out[1].magnitude is None and out[1].felt == 4 and out[1].id == "b"
    assert out[2].magnitude != out[2].magnitude and out[2].magnitude_category == "Great"
    for o in (3, 4, 5, 6):
        assert out[o].id is None and out[o].magnitude is None and out[o].depth_category == "Deep"
    assert [out[o]._payload_ok for o in range(7)] == [True, True, True, False, False, False, False]


def test_copies_count_once_and_first_arrival_wins(spark):
    rows = [rec(1, 5, "a", ev("a", magnitude=2.0), 10), rec(1, 5, "a", ev("a", magnitude=2.0), 10),
            rec(0, 9, "a", ev("a", magnitude=3.0), 10), rec(0, 2, "a", ev("a", magnitude=4.0), 20),
            rec(0, 3, "b", ev("b"), 5), rec(0, 4, None, ev("")), rec(0, 6, "A", ev("A"), 1)]
    out = {r.id: r for r in messages.dedupe_first_arrival(env(spark, rows)).collect()}
    assert set(out) == {"a", "b", "A"}
    assert (out["a"].partition, out["a"].offset, out["a"].magnitude, out["a"].copies) == (0, 9, 3.0, 3)


def test_store_refusals(spark):
    rows = [rec(0, 0, None, ev(None)), rec(0, 1, "x", ev("x", net="abcdefghijk", mag_type="m" * 11)),
            rec(0, 2, "y", ev("y", net="abcdefghij   ")), rec(0, 3, "z", "oops")]
    out = {r.offset: list(r.reasons) for r in messages.store_rejects(env(spark, rows)).collect()}
    assert out == {0: ["null_id"], 1: ["too_long:mag_type", "too_long:net"], 3: ["null_id"]}


def test_key_mismatches(spark):
    rows = [rec(0, 0, "a", ev("a")), rec(0, 1, "A", ev("a")), rec(0, 2, None, ev("a")),
            rec(0, 3, None, "bad"), rec(0, 4, "b ", ev("b"))]
    got = sorted(r.offset for r in messages.key_mismatches(env(spark, rows)).collect())
    assert got == [1, 2, 4]


def test_decode_error_counts(spark):
    rows = [rec(0, 0, "a", ev("a")), rec(0, 0, "a", ev("a")), rec(0, 1, None, "[]"),
            rec(1, 0, "b", ev("")), rec(1, 1, "c", None)]
    out = {r.partition: r.asDict() for r in messages.decode_error_counts(env(spark, rows)).collect()}
    assert out[0] == {"partition": 0, "records": 2, "bad_payload": 1, "null_key": 1, "no_id": 1,
                      "duplicate_rows": 1}
    assert out[1] == {"partition": 1, "records": 2, "bad_payload": 1, "null_key": 0, "no_id": 2,
                      "duplicate_rows": 0}


def test_revision_views(spark):
    rows = [rec(0, 0, "a", ev("a", updated="100", magnitude=3.9), 1),
            rec(0, 1, "a", ev("a", updated="300", magnitude=4.2), 2),
            rec(0, 2, "a", ev("a", updated="200", magnitude=5.5), 3),
            rec(0, 3, "a", ev("a", updated="x", magnitude=9.0), 4)]
    [h] = messages.revision_history(env(spark, rows)).collect()
    assert (h.records, h.revisions, h.first_updated, h.last_updated, h.last_magnitude) == (4, 4, 100, 300, 4.2)
    [c] = messages.reclassified_events(env(spark, rows)).collect()
    assert (c.first_category, c.last_category) == ("Minor", "Light")


def test_heavy_keys_and_approximations_against_exact(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(3000):
        k = "hot" if i % 3 == 0 else f"k{rnd.randint(0, 300)}"
        rows.append(rec(i % 4, i, k, ev(k, magnitude=rnd.uniform(-1, 7)), seconds=i * 7))
    e = env(spark, rows)
    heavy = messages.heavy_keys(e, 20).collect()
    assert heavy[0].event_key == "hot" and heavy[0].approx_records == 1000 and len(heavy) == 20
    exact = {}
    for r in rows:
        h = r[5].astimezone(dt.timezone.utc).replace(tzinfo=None, minute=0, second=0, microsecond=0)
        exact.setdefault(h, set()).add(r[0].decode())
    for r in messages.distinct_events_per_hour_approx(e).collect():
        n = len(exact[r.hour])
        assert abs(r.approx_ids - n) <= max(1, 0.05 * n)


def test_field_audit_tells_json_types_apart(spark):
    # Payloads made up for the test.
    payloads = ['{"id":"1","magnitude":5.0,"nst":-7,"gap":1e3,"rms":NaN,"felt":null,"tsunami":true,"x":{"a":1},"y":[1],"ID":"NaN","sig":12345678901234567890123}',
                '{"id":1,"id":"last"}', '{"x":{"a":1,"a":2},"nst":3}', '{}', '{}', '[{"id":1}]', '{"id":', "null", "", None]
    rows = [("t", 0, i, p.encode() if p is not None else None, None) for i, p in enumerate(payloads)]
    found = messages.field_audit(spark.createDataFrame(rows + rows[:1], "topic string, partition int, offset long, value binary, timestamp timestamp"))
    by_type = {(r.field, r.json_type): r.records for r in found.collect()}
    assert {k: n for k, n in by_type.items() if k[1] != "absent"} == {
        ("id", "string"): 2, ("magnitude", "number"): 1, ("nst", "integer"): 2, ("gap", "number"): 1, ("rms", "number"): 1, ("felt", "null"): 1,
        ("tsunami", "boolean"): 1, ("x", "object"): 2, ("y", "array"): 1, ("ID", "string"): 1, ("sig", "integer"): 1}
    declared = {r.field for r in found.filter("declared").collect()}
    assert len(declared) == 28 and all(sum(n for (f, _), n in by_type.items() if f == field) == 5 for field in declared)


def test_field_audit_tells_copies_apart_by_short_rows(spark):
    # A payload made up for the test.
    rows = [("t", 0, 1, b'{"zone":1,"id":"a","nst":2,"mmi":null}', None)] * 2
    (shape,) = messages.record_shapes(spark.createDataFrame(rows, "topic string, partition int, offset long, value binary, timestamp timestamp")).collect()
    at = dict(zip(sorted(EVENT_COLUMNS), shape.declared, strict=True))
    assert {k: v for k, v in at.items() if v != "-"} == {"id": "s", "nst": "i", "mmi": "0"}
    assert [tuple(o) for o in shape.others] == [("zone", "i")]
