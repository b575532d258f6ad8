"""One field table drives the event record everywhere.

The 28 event fields, their Spark types, where each comes from in a feed
feature, the default an absent key takes, and the column width the event
table enforces, are declared once here.  Decoding, flattening, validation,
table creation and JDBC DDL are all generated from this table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    name: str
    dtype: T.DataType
    # Path of the value inside a feed feature (a GeoJSON Feature object).
    feed_path: str
    # Value an absent key takes when a feature is flattened.
    default: object
    # VARCHAR width in the event table; None for unbounded text and numbers.
    width: int | None = None
    # Text fields that the producer renders with str(), so that a JSON null
    # becomes the word 'None' and a number its digits.
    stringified: bool = False


STRING = T.StringType()
DOUBLE = T.DoubleType()
INT = T.IntegerType()
LONG = T.LongType()

# The event record in field order, with feed paths, absent-key defaults and
# event-table widths (id 255; updated, event_type 50; alert, status 20;
# mag_type, net, tz 10).
EVENT_FIELDS: tuple[Field, ...] = (
    Field("id", STRING, "$.id", "", 255),
    Field("magnitude", DOUBLE, "$.properties.mag", 0.0),
    Field("place", STRING, "$.properties.place", ""),
    Field("timestamp", LONG, "$.properties.time", 0),
    Field("longitude", DOUBLE, "$.geometry.coordinates[0]", 0.0),
    Field("latitude", DOUBLE, "$.geometry.coordinates[1]", 0.0),
    Field("depth", DOUBLE, "$.geometry.coordinates[2]", 0.0),
    Field("mag_type", STRING, "$.properties.magType", "", 10),
    Field("nst", INT, "$.properties.nst", 0),
    Field("gap", DOUBLE, "$.properties.gap", 0.0),
    Field("dmin", DOUBLE, "$.properties.dmin", 0.0),
    Field("rms", DOUBLE, "$.properties.rms", 0.0),
    Field("net", STRING, "$.properties.net", "", 10),
    Field("updated", STRING, "$.properties.updated", "", 50, stringified=True),
    Field("tz", STRING, "$.properties.tz", "", 10, stringified=True),
    Field("url", STRING, "$.properties.url", ""),
    Field("detail", STRING, "$.properties.detail", ""),
    Field("felt", INT, "$.properties.felt", 0),
    Field("cdi", DOUBLE, "$.properties.cdi", 0.0),
    Field("mmi", DOUBLE, "$.properties.mmi", 0.0),
    Field("alert", STRING, "$.properties.alert", "", 20),
    Field("status", STRING, "$.properties.status", "", 20),
    Field("tsunami", INT, "$.properties.tsunami", 0),
    Field("sig", INT, "$.properties.sig", 0),
    Field("ids", STRING, "$.properties.ids", ""),
    Field("sources", STRING, "$.properties.sources", ""),
    Field("types", STRING, "$.properties.types", ""),
    Field("event_type", STRING, "$.properties.type", "", 50),
)

EVENT_COLUMNS: tuple[str, ...] = tuple(f.name for f in EVENT_FIELDS)
WIDTHS: dict[str, int] = {f.name: f.width for f in EVENT_FIELDS if f.width is not None}

EVENT_SCHEMA = T.StructType([T.StructField(f.name, f.dtype, True) for f in EVENT_FIELDS])

# Columns the consumer adds to a decoded record, in order.
ENRICHED_EXTRA = ("kafka_timestamp", "event_datetime", "magnitude_category",
                  "depth_category", "processed_at")
ENRICHED_COLUMNS: tuple[str, ...] = ("event_key",) + EVENT_COLUMNS + ENRICHED_EXTRA

# The event table as stored before a run: the 28 fields plus insert time.
STORED_COLUMNS: tuple[str, ...] = EVENT_COLUMNS + ("created_at",)
STORED_SCHEMA = T.StructType(
    list(EVENT_SCHEMA.fields) + [T.StructField("created_at", T.TimestampType(), True)])

# The event table this engine appends to: the enriched record plus insert time.
EVENT_TABLE_COLUMNS: tuple[str, ...] = ENRICHED_COLUMNS + ("created_at",)
EVENT_TABLE_SCHEMA = T.StructType(
    [T.StructField("event_key", STRING, True)]
    + list(EVENT_SCHEMA.fields)
    + [T.StructField("kafka_timestamp", T.TimestampType(), True),
       T.StructField("event_datetime", T.TimestampType(), True),
       T.StructField("magnitude_category", STRING, True),
       T.StructField("depth_category", STRING, True),
       T.StructField("processed_at", T.TimestampType(), True),
       T.StructField("created_at", T.TimestampType(), True)])

# A record as a topic source delivers it.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", STRING, True),
    T.StructField("partition", INT, True),
    T.StructField("offset", LONG, True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", INT, True),
])

# One fetch of a feed: the raw response with its poll number and end time.
SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("feed", STRING, True),
    T.StructField("poll_seq", LONG, True),
    T.StructField("fetched_at_ms", LONG, True),
    T.StructField("http_status", INT, True),
    T.StructField("body", STRING, True),
])

FEEDS_SCHEMA = T.StructType([
    T.StructField("feed", STRING, True),
    T.StructField("url", STRING, True),
    T.StructField("window_hours", INT, True),
    T.StructField("min_magnitude", DOUBLE, True),
    T.StructField("net_filter", STRING, True),
    T.StructField("poll_seconds", INT, True),
    T.StructField("timeout_seconds", INT, True),
])

VIEW_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", LONG, True),
    T.StructField("session_id", STRING, True),
    T.StructField("requested_at", T.TimestampType(), True),
    T.StructField("time_range", INT, True),
    T.StructField("n_intervals", INT, True),
])

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "feeds": FEEDS_SCHEMA,
    "feed_snapshots": SNAPSHOT_SCHEMA,
    "quake_messages": ENVELOPE_SCHEMA,
    "stored_quakes": STORED_SCHEMA,
    "view_requests": VIEW_REQUESTS_SCHEMA,
}

# Magnitude classes: upper bounds (exclusive) and labels; above the last bound,
# and for null or NaN, an event is Great.
MAGNITUDE_CLASSES = ((2.0, "Micro"), (4.0, "Minor"), (5.0, "Light"), (6.0, "Moderate"),
                     (7.0, "Strong"), (8.0, "Major"))
MAGNITUDE_TOP = "Great"
# Depth classes in km, the same way; null and NaN depths are Deep.
DEPTH_CLASSES = ((70.0, "Shallow"), (300.0, "Intermediate"))
DEPTH_TOP = "Deep"

# Look-back presets the dashboard offers, in hours.
TIME_RANGES = (1, 6, 24, 168)
