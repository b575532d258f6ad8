"""Dashboard sessions split into visits by idle gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismiq.operators.ranking import last_value_before
from seismiq.schema import TIME_RANGES

_MICROS_PER_DAY = 86_400_000_000


def dashboard_visits(requests: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """One row per visit: refreshes of a session with no gap above idle_minutes.

    The previous refresh time and the visit start are both prefix scans done
    by day buckets, so one very busy session is spread over many tasks.
    """
    idle = idle_minutes * 60_000_000
    r = requests.select("request_id", "session_id", "requested_at", "time_range",
                        F.unix_micros("requested_at").alias("_t"))
    r = last_value_before(r, ["session_id"], ["_t", "request_id"], "_t", "_prev", _MICROS_PER_DAY)
    starts = F.col("_prev").isNull() | (F.col("_t") - F.col("_prev") > idle)
    r = r.withColumn("_start", F.when(starts, F.col("_t")))
    r = last_value_before(r, ["session_id"], ["_t", "request_id"], "_start", "_visit", _MICROS_PER_DAY,
                          include_current=True)
    invalid = F.col("time_range").isNull() | ~F.col("time_range").isin(*TIME_RANGES)
    return (r.groupBy("session_id", "_visit")
            .agg(F.min("requested_at").alias("visit_start"),
                 F.max("requested_at").alias("visit_end"),
                 F.count(F.lit(1)).alias("requests"),
                 F.count_distinct("time_range").alias("ranges"),
                 F.count_if(invalid).alias("invalid"))
            .select("session_id", "visit_start", "visit_end", "requests", "ranges", "invalid"))
