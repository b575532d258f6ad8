"""seismiq: seismic event feeds ingested and analysed with Spark DataFrames.

Feeds of GeoJSON snapshots are flattened into typed events, carried as keyed
JSON messages, classified by magnitude and depth, stored once per event id and
turned into monitoring views, in batch and as Structured Streaming jobs.
"""

__version__ = "0.1.0"
