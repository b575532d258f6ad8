"""Published feeds hold the events their settings ask for, and read back as the same events."""

from __future__ import annotations

import json
import math

import pytest

from seismiq.operators import feed, publish
from seismiq.schema import EVENT_COLUMNS
from seismiq.sources.tables import read_table
from tests.compare import normalise

HOUR = 3_600_000


def as_read(row):
    """What a feed can carry of an event: no NaN or infinity, and 'None' for a missing updated or tz."""
    out = {k: None if isinstance(v, float) and not math.isfinite(v) else v for k, v in row.asDict().items()}
    return tuple("None" if k in ("updated", "tz") and out[k] is None else out[k] for k in EVENT_COLUMNS)


def test_no_events_give_empty_documents(spark, small_tables):
    stored = read_table(spark, small_tables, "stored_quakes").limit(0)
    found = publish.events_to_feeds(stored, read_table(spark, small_tables, "feeds")).collect()
    assert found and all(r.events == 0 and json.loads(r.body)["features"] == [] for r in found)
