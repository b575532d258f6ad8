"""Text renderings used by the dashboard tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def fixed_decimals(value: Column | str, places: int) -> Column:
    """A double rounded half-even on its exact binary value to so many decimals.

    format_number rounds the exact binary value, as Python's format does, so
    with one place 0.25 gives '0.2', 4.35 gives '4.3' and 0.15 gives '0.1'.  Thousands
    separators are not used; null and NaN give null; the sign of -0.0 is kept.
    """
    v = _col(value)
    text = F.call_function("format_number", v, F.lit("0." + "0" * places))
    # -0.0 equals 0.0 in comparisons; its text keeps the sign.
    negative_zero = (v == 0) & v.cast("string").startswith("-")
    signed = F.when((F.substring(text, 1, 1) != "-") & ((v < 0) | negative_zero),
                    F.concat(F.lit("-"), text)).otherwise(text)
    return F.when(v.isNull() | F.isnan(v), F.lit(None).cast("string")).otherwise(signed)


def one_decimal(value: Column | str) -> Column:
    return fixed_decimals(value, 1)


def with_unit(text: Column, unit: str) -> Column:
    return F.when(text.isNotNull(), F.concat(text, F.lit(unit)))


def second_text(ts_ms: Column | str) -> Column:
    """Epoch milliseconds floored to the second as 'yyyy-MM-dd HH:mm:ss' UTC, or 'N/A'."""
    v = _col(ts_ms).cast("long")
    secs = F.floor(v / 1000).cast("long")
    # Render in UTC whatever the session zone: shift by the zone's offset.
    ts = F.timestamp_seconds(secs)
    text = F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd HH:mm:ss")
    return F.coalesce(text, F.lit("N/A"))
