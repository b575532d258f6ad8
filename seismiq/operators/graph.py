"""Linking stored events that describe the same quake.

``associated_groups`` follows the associated-ids lists transitively
(connected components by iterated min-label propagation, each round one
grouped aggregate over the edges, with lineage cut at every round).
``near_duplicates`` finds pairs close in time and place with a banded
equi-join on space-time cells, exact for the given tolerances.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismiq.functions import classify
from seismiq.session import work_root


def _listed_ids(col: str = "ids"):
    return F.filter(F.split(F.coalesce(F.col(col), F.lit("")), ","), lambda x: x != "")


def connected_components(edges: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """(node, label) with label = least node of the node's component.

    edges has columns src and dst (undirected).  Every round sends each node's
    label across its edges and keeps the least label received: a partial
    aggregate, so a hub node with many edges is reduced on the map side.
    Labels are checkpointed each round to keep the plan short.  Rounds run
    until no label changes; max_rounds only guards against a bug.
    """
    work_root(edges.sparkSession)  # where checkpoints go
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.filter(F.col("src") != F.col("dst")).distinct().checkpoint()
    nodes = both.select(F.col("src").alias("node")).unionByName(edges.select(F.col("src").alias("node"))) \
        .unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    for _ in range(max_rounds):
        sent = both.join(labels, both["src"] == labels["node"]).select(F.col("dst").alias("node"), "label")
        # Pointer jumping: also adopt the label of the current label.
        jumped = labels.alias("a").join(labels.alias("b"), F.col("a.label") == F.col("b.node")) \
            .select(F.col("a.node").alias("node"), F.col("b.label").alias("label"))
        new = (labels.unionByName(sent).unionByName(jumped)
               .groupBy("node").agg(F.min("label").alias("label"))).checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "old"), "node") \
            .filter(F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            return labels
    raise RuntimeError("connected components did not converge")


def associated_groups(stored: DataFrame) -> DataFrame:
    """Per stored row: its component's least id (listed ids included) and stored size."""
    rows = stored.select("id", "ids")
    edges = rows.select(F.col("id").alias("src"), F.explode(_listed_ids()).alias("dst"))
    # Every stored id is a node, also when it lists nothing.
    self_edges = rows.select(F.col("id").alias("src"), F.col("id").alias("dst"))
    labels = connected_components(edges.unionByName(self_edges))
    stored_labels = rows.select("id").join(labels, rows["id"] == labels["node"]).select("id", "label")
    sizes = stored_labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (stored_labels.join(sizes, "label")
            .select("id", F.col("label").alias("group_id"), "group_size"))


def near_duplicates(stored: DataFrame, max_dt_ms: int = 2000, max_deg: float = 0.1) -> DataFrame:
    """Pairs id_a < id_b within max_dt_ms in time and max_deg in latitude and longitude.

    Each event is keyed by its (time, latitude, longitude) cell, cells being as
    large as the tolerances; the other side of the join is copied into the 27
    cells around, so every qualifying pair meets in exactly one cell and the
    join stays an equi-join.
    """
    # Cells a hair wider than the tolerance, so rounding never pushes a pair
    # that qualifies two cells apart.
    cell = max_deg * (1 + 1e-9)
    ok = (F.col("timestamp").isNotNull() & (F.col("timestamp") != 0)
          & classify.is_number("longitude") & classify.is_number("latitude"))
    e = stored.filter(ok).select(
        "id", "timestamp", "latitude", "longitude", "ids",
        F.floor(F.col("timestamp") / max_dt_ms).cast("long").alias("ct"),
        F.floor(F.col("latitude") / cell).cast("long").alias("cy"),
        F.floor(F.col("longitude") / cell).cast("long").alias("cx"))
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    b = (e.select("*", F.explode(offsets).alias("dt"))
         .select("*", F.explode(offsets).alias("dy"))
         .select("*", F.explode(offsets).alias("dx"))
         .select(F.col("id").alias("id_b"), F.col("timestamp").alias("ts_b"), F.col("latitude").alias("lat_b"),
                 F.col("longitude").alias("lon_b"), F.col("ids").alias("ids_b"),
                 (F.col("ct") + F.col("dt")).alias("ct"), (F.col("cy") + F.col("dy")).alias("cy"),
                 (F.col("cx") + F.col("dx")).alias("cx")))
    a = e.select(F.col("id").alias("id_a"), F.col("timestamp").alias("ts_a"), F.col("latitude").alias("lat_a"),
                 F.col("longitude").alias("lon_a"), F.col("ids").alias("ids_a"), "ct", "cy", "cx")
    pairs = (a.join(b, ["ct", "cy", "cx"])
             .filter((F.col("id_a") < F.col("id_b"))
                     & (F.abs(F.col("ts_b") - F.col("ts_a")) <= max_dt_ms)
                     & (F.abs(F.col("lat_b") - F.col("lat_a")) <= max_deg)
                     & (F.abs(F.col("lon_b") - F.col("lon_a")) <= max_deg)))
    linked = (F.array_contains(F.split(F.coalesce("ids_a", F.lit("")), ","), F.col("id_b"))
              | F.array_contains(F.split(F.coalesce("ids_b", F.lit("")), ","), F.col("id_a")))
    return pairs.select("id_a", "id_b", (F.col("ts_b") - F.col("ts_a")).alias("dt_ms"), linked.alias("linked"))
