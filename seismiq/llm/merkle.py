"""A Merkle manifest of a dataset: one digest for all rows, one for each group, and a proof for every row.

Rows are leaves of their group's tree, in which every 16 consecutive nodes have
a parent.  Aligned builders each take a block of 4,096 leaves and append its
nodes to a log as they are completed: children first, then their parent.  The
subtree sizes give every node's position in such a log directly, so the
siblings that prove a row are read from it by position.  The roots of the
blocks are the leaves of the next tier of logs, up to the group's root; the
groups' roots form a last tree in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seismiq.session import run_folder

FAN = 16
BLOCK_HEIGHT = 3
BLOCK = FAN ** BLOCK_HEIGHT
HEX = 64  # characters of a digest
ROW_BITS = 33  # monotonically_increasing_id keeps the partition above them
STEPS = "array<struct<place int, siblings string>>"


def row_digest(columns: list[Column | str]) -> Column:
    """The hex sha256 of a row's columns: ``-`` for a null, else its UTF-8 byte count, a colon and the value as text."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def parent_of(digests: str) -> str:
    return hashlib.sha256(digests.encode()).hexdigest()


def height_of(leaves: int) -> int:
    """Levels above the leaves until one node remains."""
    height = 0
    while FAN ** height < leaves:
        height += 1
    return height


def append_nodes(leaves: list[str], height: int) -> str:
    """The log of one block: all its nodes up to height, each as soon as its last child is there."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(height + 1)]

    def add(level: int, digest: str) -> None:
        log.append(digest)
        waiting[level].append(digest)
        if level < height and len(waiting[level]) == FAN:
            close(level)

    def close(level: int) -> None:
        run, waiting[level] = waiting[level], []
        add(level + 1, parent_of("".join(run)))

    for leaf in leaves:
        add(0, leaf)
    for level in range(height):
        if waiting[level]:
            close(level)
    return "".join(log)


def position(level: int, place: int, leaves: int, height: int) -> int:
    """Where a node stands in its block's log: the number of nodes completed before it."""
    up_to = sum(min((place + 1) * FAN ** (level - k), -(-leaves // FAN ** k)) for k in range(level + 1))
    above = sum(place // FAN ** (k - level) for k in range(level + 1, height + 1))
    return up_to + above - 1


def run_of(log: str, leaves: int, height: int, level: int, first: int) -> str:
    """The digests of the run that begins with node number first of a level."""
    last = min(first + FAN, -(-leaves // FAN ** level))
    at = [HEX * position(level, place, leaves, height) for place in range(first, last)]
    return "".join([log[a:a + HEX] for a in at])


def _leaf_proofs(block: dict[str, object], places: list[int]) -> pa.Array:
    """For leaves of one block, level by level up to the root of all: the siblings and how many stand before the node."""
    log, leaves, height, above = (block[c] for c in ("log", "leaves", "height", "above"))
    runs: dict[tuple[int, int], str] = {}
    before, siblings = [], []
    for place in places:
        for level in range(height):
            own = place % FAN
            if (run := runs.get((level, place - own))) is None:
                run = runs[level, place - own] = run_of(log, leaves, height, level, place - own)
            before.append(own)
            siblings.append(run[:HEX * own] + run[HEX * (own + 1):])
            place //= FAN
        before += [step["place"] for step in above]
        siblings += [step["siblings"] for step in above]
    steps = pa.StructArray.from_arrays([pa.array(before, pa.int32()), pa.array(siblings, pa.string())], ["place", "siblings"])
    return pa.ListArray.from_arrays(pa.array(np.arange(len(places) + 1) * (height + len(above)), pa.int32()), steps)


def build_logs(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """The logs of all trees, tier by tier: (tree, total, block, leaves, height, log, root), a row for each block.

    nodes are the leaves: (tree, total, place, digest), total being the tree's
    number of leaves.  A tree of more than one block goes on in the next tier.
    """
    def build(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        total = rows.column("total")[0].as_py()
        leaves = rows.sort_by("place").column("digest").to_pylist()
        height = BLOCK_HEIGHT if total > BLOCK else height_of(total)
        log = append_nodes(leaves, height)
        return pa.table({"tree": [key[0].as_py()], "total": [total], "block": [key[1].as_py()], "leaves": [len(leaves)],
                         "height": pa.array([height], pa.int32()), "log": [log], "root": [log[-HEX:]]})

    tiers: list[DataFrame] = []
    while True:
        path = f"{folder}/{len(tiers)}"
        (nodes.withColumn("block", F.floor(F.col("place") / BLOCK)).groupBy("tree", "block")
         .applyInArrow(build, "tree long, total long, block long, leaves long, height int, log string, root string").write.parquet(path))
        tiers.append(nodes.sparkSession.read.parquet(path))
        onward = tiers[-1].filter(F.col("total") > BLOCK)
        if onward.isEmpty():
            return tiers
        nodes = onward.select("tree", F.ceil(F.col("total") / BLOCK).alias("total"), F.col("block").alias("place"), F.col("root").alias("digest"))


def _every_leaf(logs: DataFrame) -> DataFrame:
    """(tree, place, proof) for all leaves of the logs, which carry ``above``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                places = list(range(block["leaves"]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block["tree"]] * len(places)), pa.array([block["block"] * BLOCK + p for p in places]), _leaf_proofs(block, places)],
                    names=["tree", "place", "proof"])

    return logs.mapInArrow(run, f"tree long, place long, proof {STEPS}")


def with_proofs_above(tiers: list[DataFrame], of_trees: DataFrame) -> DataFrame:
    """The first tier's logs with ``above``, the proof of the block's root, from that of each tree's root, (tree, above)."""
    logs = None
    for tier in reversed(tiers):
        whole = tier.filter(F.col("total") <= BLOCK).join(of_trees, "tree")
        if logs is not None:
            of_blocks = _every_leaf(logs).select("tree", F.col("place").alias("block"), F.col("proof").alias("above"))
            whole = whole.unionByName(tier.filter(F.col("total") > BLOCK).join(of_blocks, ["tree", "block"]))
        logs = whole
    return logs


def _numbered(rows: DataFrame, order: list[Column], folder: str) -> DataFrame:
    """rows with ``number``, their place in the whole order from 0, without a window over all of them."""
    rows.orderBy(*order).withColumn("at", F.monotonically_increasing_id()).write.parquet(folder)
    laid = rows.sparkSession.read.parquet(folder).withColumn("part", F.shiftright("at", ROW_BITS))
    before = F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    # One row for each partition.
    starts = laid.groupBy("part").agg(F.count(F.lit(1)).alias("rows")).select("part", F.coalesce(before, F.lit(0)).alias("before"))
    number = F.col("before") + F.col("at").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return laid.join(starts, "part").withColumn("number", number).drop("part", "at", "before")


def prove_rows(rows: DataFrame, digest: str = "leaf", group: str = "source", order: str = "doc_id") -> DataFrame:
    """rows with ``subroot``, ``root`` and ``proof``: the digest of the row's group, that of all rows, and what links the row to it.

    Leaves stand in the order of the column order within their group, groups
    in their own order, null first; equal places are told apart by digest, and
    repeated rows are leaves each.  A proof lists, level by level, the siblings
    of the node and how many of them stand before it; ``fold`` applies it.
    New columns replace columns of the same name.  An empty table has no rows
    and no root.
    """
    spark = rows.sparkSession
    folder = run_folder(spark, "merkle")
    kept = [c for c in rows.columns if c.lower() not in ("subroot", "root", "proof")]
    (rows.select(F.col(group).alias("group"), F.col(order).alias("order"), F.col(digest).alias("digest"), F.struct(*kept).alias("row"))
     .write.parquet(f"{folder}/rows"))
    leaves = _numbered(spark.read.parquet(f"{folder}/rows"), [F.asc_nulls_first("group"), F.asc_nulls_first("order"), F.asc("digest")], f"{folder}/ordered")
    trees = leaves.groupBy(F.col("group").alias("of")).agg(F.min("number").alias("tree"), F.count(F.lit(1)).alias("total"))
    leaves = (leaves.join(trees, leaves["group"].eqNullSafe(trees["of"]))
              .select("tree", "total", (F.col("number") - F.col("tree")).alias("place"), "digest", "row"))
    tiers = build_logs(leaves.drop("row"), f"{folder}/logs")

    finished = [t.filter(F.col("total") <= BLOCK).select("tree", F.col("root").alias("subroot")) for t in tiers]
    subroots = _numbered(reduce(DataFrame.unionByName, finished), [F.asc("tree")], f"{folder}/subroots")
    count = F.lit(subroots.count())
    top = build_logs(subroots.select(F.lit(0).cast("long").alias("tree"), count.alias("total"), F.col("number").alias("place"), F.col("subroot").alias("digest")),
                     f"{folder}/top")
    root = top[-1].select("root").first()
    of_all = spark.range(1).select(F.col("id").alias("tree"), F.array().cast(STEPS).alias("above"))
    of_groups = (_every_leaf(with_proofs_above(top, of_all)).join(subroots, F.col("place") == F.col("number"))
                 .select(subroots["tree"], F.col("proof").alias("above")))

    def prove(own: pa.Table, block: pa.Table) -> pa.Table:
        first = block.select(["log", "leaves", "height", "above"]).to_pylist()[0]
        return pa.table({"tree": own.column("tree"), "row": own.column("row"), "proof": _leaf_proofs(first, [p % BLOCK for p in own.column("place").to_pylist()])})

    blocks = with_proofs_above(tiers, of_groups)
    rows_of_block = leaves.select("tree", F.floor(F.col("place") / BLOCK).alias("block"), "place", "row").groupBy("tree", "block")
    schema = T.StructType([T.StructField("tree", T.LongType()), leaves.schema["row"], T.StructField("proof", T._parse_datatype_string(STEPS))])
    proved = rows_of_block.cogroup(blocks.groupBy("tree", "block")).applyInArrow(prove, schema)
    return (proved.join(subroots.select("tree", "subroot"), "tree")
            .select("row.*", "subroot", F.lit(root[0] if root else None).cast("string").alias("root"), "proof"))


def fold(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """The digest of all rows that follows from one leaf and its proof."""
    def up(digest: Column, step: Column) -> Column:
        before = step["place"] * HEX
        return F.sha2(F.concat(step["siblings"].substr(F.lit(1), before), digest, step["siblings"].substr(before + 1, F.length(step["siblings"]))), 256)

    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, up)


def proof_digest(proof: Column | str = "proof") -> Column:
    """The hex sha256 of all siblings of a proof, one after another."""
    steps = F.col(proof) if isinstance(proof, str) else proof
    return F.sha2(F.array_join(steps["siblings"], ""), 256)
