"""Properties over generated events: codec round trip, histogram totals, idempotent ingest."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seismiq.functions import codec
from seismiq.schema import EVENT_SCHEMA

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)
finite = st.floats(allow_nan=False, allow_infinity=False, width=64)
event = st.fixed_dictionaries({
    "id": st.one_of(st.none(), text), "magnitude": st.one_of(st.none(), finite),
    "place": st.one_of(st.none(), text), "timestamp": st.one_of(st.none(), st.integers(-2**62, 2**62)),
    "nst": st.one_of(st.none(), st.integers(-2**31, 2**31 - 1)), "updated": st.one_of(st.none(), text),
})


def full(e):
    row = {f.name: None for f in EVENT_SCHEMA.fields}
    row.update(e)
    return tuple(row[f.name] for f in EVENT_SCHEMA.fields)


@SETTINGS
@given(st.lists(event, min_size=1, max_size=6))
def test_decode_inverts_encode(spark, events):
    df = spark.createDataFrame([full(e) for e in events], EVENT_SCHEMA)
    back = (df.select(codec.encode_event().alias("value"))
            .select(codec.decode_value("value").alias("d")).select(*codec.event_fields(F.col("d"))))
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
