"""Scalar functions: classes, event time, text formats."""

from __future__ import annotations

from pyspark.sql import functions as F

from seismiq.functions import classify, text


def test_magnitude_classes(spark):
    vals = [(-1.0, "Micro"), (1.99, "Micro"), (2.0, "Minor"), (4.0, "Light"), (5.0, "Moderate"),
            (6.0, "Strong"), (7.0, "Major"), (8.0, "Great"), (None, "Great"), (float("nan"), "Great")]
    df = spark.createDataFrame([(v,) for v, _ in vals], "m double")
    got = [r[0] for r in df.select(classify.magnitude_category("m")).collect()]
    assert got == [c for _, c in vals]


def test_depth_classes(spark):
    vals = [(-2.0, "Shallow"), (69.99, "Shallow"), (70.0, "Intermediate"), (299.99, "Intermediate"),
            (300.0, "Deep"), (None, "Deep"), (float("nan"), "Deep")]
    df = spark.createDataFrame([(v,) for v, _ in vals], "d double")
    got = [r[0] for r in df.select(classify.depth_category("d")).collect()]
    assert got == [c for _, c in vals]


def test_event_time_truncates_and_hour_floors(spark):
    df = spark.createDataFrame([(1704067200999,), (-1500,), (0,), (None,)], "t long")
    rows = df.select(F.date_format(classify.event_datetime("t"), "yyyy-MM-dd HH:mm:ss").alias("e"),
                     F.date_format(classify.event_hour("t"), "yyyy-MM-dd HH:mm").alias("h")).collect()
    assert [r.e for r in rows] == ["2024-01-01 00:00:00", "1969-12-31 23:59:59", "1970-01-01 00:00:00", None]
    assert [r.h for r in rows] == ["2024-01-01 00:00", "1969-12-31 23:00", "1970-01-01 00:00", None]


def test_one_decimal_rounds_the_binary_value(spark, tmp_path):
    vals = [0.25, 4.35, 0.15, -0.04, -0.0, 0.0, 1234.5, float("nan"), None, 2.0, -2.25]
    # Written and read back so the expression runs in generated code over a scan.
    path = str(tmp_path / "vals")
    spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, x double").write.parquet(path)
    df = spark.read.parquet(path).orderBy("i")
    got = [r[0] for r in df.select(text.one_decimal("x")).collect()]
    expected = [None if v is None or v != v else f"{v:.1f}" for v in vals]
    assert got == expected


def test_second_text(spark):
    df = spark.createDataFrame([(1704067200999,), (-1500,), (None,)], "t long")
    got = [r[0] for r in df.select(text.second_text("t")).collect()]
    assert got == ["2024-01-01 00:00:00", "1969-12-31 23:59:58", "N/A"]


def test_revision_number(spark):
    df = spark.createDataFrame([("1741017237000",), ("None",), ("",), (None,), ("12a",)], "u string")
    assert [r[0] for r in df.select(classify.revision_number("u")).collect()] == [1741017237000, None, None, None, None]


def test_hours_and_dates_ignore_the_session_zone(spark):
    import datetime as dt
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([(1741000000123,)], "t long").select(
            classify.event_hour("t").alias("h"), classify.utc_day("t").alias("d"),
            classify.hour_start(F.timestamp_millis(F.col("t"))).alias("hs"),
            classify.date_of(F.timestamp_millis(F.lit(1741046399999))).alias("dd"),
            text.second_text("t").alias("s"))
        r = df.first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert r.h == r.hs == dt.datetime(2025, 3, 3, 11, 0)
    assert r.d == dt.date(2025, 3, 3) and r.dd == dt.date(2025, 3, 3)
    assert r.s == "2025-03-03 11:06:40"
