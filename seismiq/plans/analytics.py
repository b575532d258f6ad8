"""Analytics jobs over the stored event table and the dashboard request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seismiq.operators import stats
from seismiq.sources.tables import read_table


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_quakes")


def classify_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.classify_events(_stored(spark, tables_dir))


def category_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.category_matrix(_stored(spark, tables_dir))


def daily_network_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.daily_network_counts(_stored(spark, tables_dir))


def largest_per_day(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return stats.largest_per_day(_stored(spark, tables_dir), k)


def rolling_24h_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.rolling_24h_counts(_stored(spark, tables_dir))


def rate_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.rate_anomalies(_stored(spark, tables_dir))


def map_density_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.map_density_grid(_stored(spark, tables_dir))


def magnitude_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.magnitude_percentiles_approx(_stored(spark, tables_dir))


def range_scan(spark: SparkSession, tables_dir: str, t_from=None, t_to=None, m_lo=None, m_hi=None,
               lon_lo=None, lon_hi=None, lat_lo=None, lat_hi=None) -> DataFrame:
    """Events within the given bounds of time, magnitude and position; a bound left out does not filter."""
    return stats.range_scan(_stored(spark, tables_dir), t_from, t_to, m_lo, m_hi,
                            lon_lo, lon_hi, lat_lo, lat_hi)


def minor_events_in_california(spark: SparkSession, tables_dir: str, t_from=None, t_to=None, m_lo=2.0, m_hi=4.0,
                               lon_lo=-125.0, lon_hi=-114.0, lat_lo=32.0, lat_hi=42.0) -> DataFrame:
    """``range_scan`` with magnitudes 2 to 4 and the box around California where nothing else is given; None lifts a bound."""
    return range_scan(spark, tables_dir, t_from, t_to, m_lo, m_hi, lon_lo, lon_hi, lat_lo, lat_hi)


def dashboard_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    from seismiq.operators.sessions import dashboard_visits
    return dashboard_visits(read_table(spark, tables_dir, "view_requests"))


def near_duplicate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    from seismiq.operators.graph import near_duplicates
    return near_duplicates(_stored(spark, tables_dir))


def associated_event_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    from seismiq.operators.graph import associated_groups
    return associated_groups(_stored(spark, tables_dir))


def gutenberg_richter_b_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per network: completeness magnitude and b-value of the magnitude-frequency law."""
    return stats.gutenberg_richter_b_value(_stored(spark, tables_dir))


def aftershock_sequences(spark: SparkSession, tables_dir: str, min_magnitude: float = 5.0) -> DataFrame:
    """Per large event: the smaller events inside its space-time window."""
    return stats.aftershock_sequences(_stored(spark, tables_dir), min_magnitude)


def network_completeness_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and network: completeness magnitude and b-value."""
    return stats.network_completeness_by_day(_stored(spark, tables_dir))


def region_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, largest magnitude, felt reports and latest event per region."""
    return stats.region_activity(_stored(spark, tables_dir))
