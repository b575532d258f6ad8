"""Fetching feed URLs on the executors.

The feeds table lists each feed's URL and timeout.  Fetches run inside
``mapInPandas`` tasks, a few feeds per task, so many feeds are polled in
parallel and no response passes through the driver.  Each fetch yields one
snapshot row: the status (null when the fetch failed or timed out), the end
time, and the body text.  ``file://`` URLs work too, for archives on disk.
"""

from __future__ import annotations

import sys
import time
import urllib.error
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismiq.schema import SNAPSHOT_SCHEMA

try:
    # Ship this module's task functions by value, so executors need not have
    # the package installed.
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass


def fetch(url: str, timeout: float) -> tuple[int | None, str | None]:
    """(status, body) of one GET; (None, None) on a transport error or timeout."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            status = getattr(resp, "status", None) or 200
            return int(status), resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as e:
        try:
            body = e.read().decode("utf-8", errors="replace")
        except Exception:
            body = None
        return int(e.code), body
    except Exception:
        return None, None


SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT_SCHEMA.fields]


def _fetch_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for row in pdf.itertuples(index=False):
            status, body = fetch(row.url, float(row.timeout_seconds or 30))
            ended = int(time.time() * 1000)
            poll = row.poll_seq if row.poll_seq is not None and not pd.isna(row.poll_seq) \
                else ended // (1000 * int(row.poll_seconds or 60))
            out.append((row.feed, int(poll), ended, status, body))
        yield pd.DataFrame(out, columns=SNAPSHOT_COLUMNS).astype(
            {"http_status": "Int32", "poll_seq": "int64", "fetched_at_ms": "int64"})


def fetch_feeds(feeds: DataFrame, poll_seq: int | None = None, feeds_per_task: int = 4) -> DataFrame:
    """One snapshot row per feed fetched now.

    poll_seq defaults to the poll period number of the fetch time
    (fetched_at_ms divided by the feed's poll period).
    """
    n = feeds.count()
    parts = max(1, -(-n // feeds_per_task))
    todo = feeds.select("feed", "url", "timeout_seconds", "poll_seconds",
                        F.lit(poll_seq).cast("long").alias("poll_seq")).repartition(parts)
    return todo.mapInPandas(_fetch_batches, SNAPSHOT_SCHEMA)
