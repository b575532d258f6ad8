"""Dashboard jobs over the stored event table.

Each view takes the slice parameters: ``as_of`` (default: the latest insert
time in the table), ``hours`` (default 24) and ``limit`` (default 1000;
``None`` analyses the whole window).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seismiq.operators import views
from seismiq.sources.tables import read_table


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_quakes")


def _slice(spark, tables_dir, hours, limit, as_of):
    return views.dashboard_slice(_stored(spark, tables_dir), hours, limit, as_of)


def recent_events(spark: SparkSession, tables_dir: str, hours=views.DEFAULT_HOURS,
                  limit=views.DEFAULT_LIMIT, as_of=None) -> DataFrame:
    return views.recent_events(_stored(spark, tables_dir), hours, limit, as_of)


def summary_stats(spark: SparkSession, tables_dir: str, hours=views.DEFAULT_HOURS,
                  limit=views.DEFAULT_LIMIT, as_of=None) -> DataFrame:
    return views.summary_stats(_slice(spark, tables_dir, hours, limit, as_of))


def magnitude_histogram(spark: SparkSession, tables_dir: str, hours=views.DEFAULT_HOURS,
                        limit=views.DEFAULT_LIMIT, as_of=None) -> DataFrame:
    return views.histogram(_slice(spark, tables_dir, hours, limit, as_of), "magnitude")


def depth_histogram(spark: SparkSession, tables_dir: str, hours=views.DEFAULT_HOURS,
                    limit=views.DEFAULT_LIMIT, as_of=None) -> DataFrame:
    return views.histogram(_slice(spark, tables_dir, hours, limit, as_of), "depth")


def hourly_counts(spark: SparkSession, tables_dir: str, hours=views.DEFAULT_HOURS,
                  limit=views.DEFAULT_LIMIT, as_of=None) -> DataFrame:
    return views.hourly_counts(_slice(spark, tables_dir, hours, limit, as_of))


def map_points(spark: SparkSession, tables_dir: str, hours=views.DEFAULT_HOURS,
               limit=views.DEFAULT_LIMIT, as_of=None) -> DataFrame:
    return views.map_points(_slice(spark, tables_dir, hours, limit, as_of))


def latest_table(spark: SparkSession, tables_dir: str, hours=views.DEFAULT_HOURS,
                 limit=views.DEFAULT_LIMIT, as_of=None) -> DataFrame:
    return views.latest_table(_slice(spark, tables_dir, hours, limit, as_of))


def dashboard_views(spark: SparkSession, tables_dir: str, hours=views.DEFAULT_HOURS,
                    limit=views.DEFAULT_LIMIT, as_of=None) -> DataFrame:
    """One refresh: the six views from one slice, written together, as (view, row JSON) rows."""
    from seismiq.session import run_folder
    folder = run_folder(spark, "dashboard_views")
    paths = {name: f"{folder}/{name}" for name in views.VIEW_NAMES}
    views.write_views(_stored(spark, tables_dir), paths, hours, limit, as_of)
    return views.views_as_rows({name: spark.read.parquet(p) for name, p in paths.items()})


def request_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.request_views(spark, read_table(spark, tables_dir, "view_requests"),
                               _stored(spark, tables_dir))


def headline_cards(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The headline figures as display text, for every look-back on offer."""
    return views.headline_cards(read_table(spark, tables_dir, "stored_quakes"), as_of)
