"""Event time, magnitude class and depth class as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seismiq.schema import DEPTH_CLASSES, DEPTH_TOP, MAGNITUDE_CLASSES, MAGNITUDE_TOP

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def class_label(value: Column | str, bounds, top: str, null_label: str | None = None) -> Column:
    """Label of the first (bound, label) whose bound exceeds value, else top.

    Null and NaN fail every comparison, so they take top unless null_label
    is given.
    """
    v = _col(value)
    expr = None
    if null_label is not None:
        expr = F.when(v.isNull() | F.isnan(v), F.lit(null_label))
    for bound, label in bounds:
        expr = F.when(v < bound, F.lit(label)) if expr is None else expr.when(v < bound, F.lit(label))
    return expr.otherwise(F.lit(top))


def magnitude_category(magnitude: Column | str = "magnitude", null_label: str | None = None) -> Column:
    """< 2 Micro, < 4 Minor, < 5 Light, < 6 Moderate, < 7 Strong, < 8 Major, else Great."""
    return class_label(magnitude, MAGNITUDE_CLASSES, MAGNITUDE_TOP, null_label)


def depth_category(depth: Column | str = "depth", null_label: str | None = None) -> Column:
    """< 70 km Shallow, < 300 km Intermediate, else Deep."""
    return class_label(depth, DEPTH_CLASSES, DEPTH_TOP, null_label)


def _time(seconds: Column) -> Column:
    """Epoch seconds as a timestamp; null outside the years 1 to 9999, as for times in another unit."""
    return F.when(seconds.between(-62_135_596_800, 253_402_300_799), F.timestamp_seconds(seconds))


def event_datetime(ts_ms: Column | str = "timestamp") -> Column:
    """Epoch milliseconds to a timestamp of whole seconds, truncated toward zero; null if no time can be formed."""
    return _time(_trunc_div(_col(ts_ms).cast("long"), 1000))


def _trunc_div(v: Column, d: int) -> Column:
    # Integral division truncating toward zero, as Java long division does.
    return F.when(v >= 0, F.floor(v / d)).otherwise(-F.floor(-v / d)).cast("long")


def floor_ms(ts_ms: Column | str, unit_ms: int) -> Column:
    """Epoch milliseconds floored to a multiple of unit_ms (also for negatives)."""
    v = _col(ts_ms).cast("long")
    return v - F.pmod(v, F.lit(unit_ms).cast("long"))


def event_hour(ts_ms: Column | str = "timestamp") -> Column:
    """Start of the UTC hour containing epoch milliseconds; null if no time can be formed."""
    return _time(F.floor(floor_ms(ts_ms, MS_PER_HOUR) / 1000).cast("long"))


def hour_index(ts_ms: Column | str = "timestamp") -> Column:
    """Hours since the epoch (floor), for range frames over hours."""
    return F.floor(_col(ts_ms).cast("long") / MS_PER_HOUR).cast("long")


def hour_start(ts: Column | str) -> Column:
    """A timestamp floored to the start of its UTC hour, whatever the session zone."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def date_of(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / 86_400_000_000).try_cast("int"))


def utc_day(ts_ms: Column | str = "timestamp") -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session zone."""
    return F.date_from_unix_date(F.floor(_col(ts_ms).cast("long") / MS_PER_DAY).try_cast("int"))


def is_number(c: Column | str) -> Column:
    """True when a double is neither null nor NaN."""
    v = _col(c)
    return v.isNotNull() & ~F.isnan(v)


def number_or_null(c: Column | str) -> Column:
    """The double, with NaN mapped to null so aggregates skip it."""
    v = _col(c)
    return F.when(is_number(v), v)


def revision_number(updated: Column | str = "updated") -> Column:
    """The revision text read as a 64-bit integer; other text gives null."""
    return _col(updated).try_cast("bigint")
