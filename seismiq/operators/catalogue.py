"""The clean catalogue: one row per quake, whichever networks and ids reported it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismiq.functions import classify
from seismiq.operators.graph import associated_groups

CATALOGUE_COLUMNS = ("id", "magnitude", "place", "timestamp", "longitude", "latitude", "depth", "mag_type", "net", "updated", "alert", "status", "event_type")


def unify_reports(reports: DataFrame) -> DataFrame:
    """One row per group of reports that list each other's ids, from its preferred report, with ``report_ids``.

    reports has one row per id.  Deleted ones go first, with the links they
    list.  Of a group, reviewed reports come before others, then the newest
    revision (a revision that is no integer is the oldest), then the least id.
    """
    kept = reports.filter(~F.col("status").eqNullSafe("deleted"))
    revision = classify.revision_number("updated")
    # The bits of an integer turned over reverse the order without overflow.
    order = F.struct(~F.col("status").eqNullSafe("reviewed"), revision.isNull(), F.coalesce(F.bitwise_not(revision), F.lit(0).cast("long")), "id")
    return (kept.join(associated_groups(kept).select("id", "group_id"), "id").groupBy("group_id")
            .agg(F.min_by(F.struct(*CATALOGUE_COLUMNS), order).alias("preferred"), F.array_sort(F.collect_list("id")).alias("report_ids"))
            .select("preferred.*", "report_ids"))
