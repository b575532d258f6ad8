"""Dashboard slice and views, and stored-table analytics, on rows built here."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from seismiq.operators import ranking, sessions, views

AS_OF = dt.datetime(2024, 1, 31)


def test_sessions_across_day_buckets(spark):
    t0 = dt.datetime(2025, 3, 3, 23, 40)
    gaps = [0, 10, 25, 31, 30, 5, 120, 1]
    times, t = [], t0
    for g in gaps:
        t = t + dt.timedelta(minutes=g)
        times.append(t)
    r = spark.createDataFrame([(i, "s1", x, 24 if i % 2 else None, 0) for i, x in enumerate(times)],
                              "request_id long, session_id string, requested_at timestamp, time_range int, n_intervals int")
    visits = sorted((v.visit_start, v.requests, v.invalid) for v in sessions.dashboard_visits(r).collect())
    assert [(n, bad) for _, n, bad in visits] == [(3, 2), (3, 1), (2, 1)]


def test_global_rank_matches_sorted_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(7)
    ranked = ranking.global_rank(df, [F.desc("k")], "rank").collect()
    assert sorted((r.rank, r.k) for r in ranked) == [(i + 1, 4999 - i) for i in range(5000)]
