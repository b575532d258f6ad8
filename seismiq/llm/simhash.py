"""Near-duplicate documents by SimHash, with candidates from anchor points.

Two fingerprints that differ in few bits differ in at most one bit in one of
three blocks of the fingerprint.  The words of a block are covered by anchors:
the codewords of a Hamming(15, 11) code, beside the block's other bits as they
are.  Every block lies within one bit of an anchor (its home), so a fingerprint
that is copied to every anchor within two bits meets each partner at the
partner's home.  Comparison happens per anchor, on all 64 bits, so it is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismiq.llm.text_batches import map_texts
from seismiq.operators.graph import connected_components
from seismiq.session import run_folder

SEED = 42
BLOCKS = ((0, 21), (21, 21), (42, 22))  # first bit and width
CODED = 15
#: Differing bits up to which the three blocks find every pair: one block then differs in one bit at most.
MOST_BITS = 5
LARGE_GROUP = 64
SPLIT_GROUP = 20_000


def fingerprint(words: list[bytes], shingle: int) -> int:
    """The bits that are set in more than half of the shingles' hashes; fewer words are one shingle, none give zero."""
    if not words:
        return 0
    text = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(text, SEED)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.append(0, ends[:-shingle]).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(text[a:b], SEED) for a, b in zip(starts, (ends[shingle - 1:] - 1).tolist())], np.uint64)
    count = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        count += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * count > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4, keep: list[str] | None = None) -> DataFrame:
    """docs with ``fingerprint``, a signed 64-bit number, of the whole text.

    A-Z count as lower case; words are what white space (ASCII) separates.
    Null texts and texts without a word have fingerprint zero.
    """
    def score(texts: pa.Array) -> dict[str, object]:
        values = np.array([fingerprint(t.encode().lower().split(), shingle) if t else 0 for t in texts.to_pylist()], np.uint64)
        return {"fingerprint": values.view(np.int64)}

    return map_texts(docs, score, "fingerprint long", keep)


def _syndrome(bits: np.ndarray) -> np.ndarray:
    """Zero for the codewords of the Hamming code; otherwise the position, from 1, of the one bit to flip."""
    out = np.zeros(len(bits), np.int64)
    for i in range(CODED):
        out ^= np.where(bits >> i & 1, i + 1, 0)
    return out


def _steps(width: int) -> list[np.ndarray]:
    """Per syndrome, the changes of up to two bits that lead to an anchor; the first one leads home."""
    changes = np.array(sorted((sum(1 << i for i in bits) for n in range(3) for bits in combinations(range(width), n)),
                              key=lambda m: (m.bit_count(), m)), np.int64)
    of = _syndrome(changes)
    return [changes[of == s][np.argsort(changes[of == s] >> CODED != 0, kind="stable")] for s in range(CODED + 1)]


def at_anchors(distinct: DataFrame) -> DataFrame:
    """(anchor, home, fingerprint): each fingerprint at every anchor within two bits, in each block."""
    steps = [_steps(width) for _, width in BLOCKS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for k, (first, width) in enumerate(BLOCKS):
                bits = values >> first & (1 << width) - 1
                syndrome = _syndrome(bits)
                for s, changes in enumerate(steps[k]):
                    own = syndrome == s
                    anchor = (bits[own][:, None] ^ changes) | k << 32
                    home = np.zeros(anchor.shape, bool)
                    home[:, 0] = True
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchor.ravel()), pa.array(home.ravel()), pa.array(np.repeat(values[own], len(changes)))],
                        names=["anchor", "home", "fingerprint"])

    return distinct.select("fingerprint").mapInArrow(run, "anchor long, home boolean, fingerprint long")


def _links(home: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of one anchor that are near each other through its homes."""
    label = np.arange(len(values))
    for i in np.flatnonzero(home):
        near = np.flatnonzero(np.bitwise_count((values ^ values[i]).view(np.uint64)) <= max_bits)
        labels = np.unique(label[near])
        if len(labels) > 1:
            label[np.isin(label, labels)] = labels[0]
    moved = label != np.arange(len(values))
    return values[moved], values[label[moved]]


def _compare(anchor: np.ndarray, home: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among whole groups of equal anchor, which stand together."""
    starts = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    sizes = np.diff(np.append(starts, len(anchor)))
    found = [_links(home[s:s + n], values[s:s + n], max_bits) for s, n in zip(starts[sizes > LARGE_GROUP], sizes[sizes > LARGE_GROUP])]
    group = np.repeat(np.arange(len(starts)), sizes)
    homes = np.flatnonzero(home & (sizes[group] <= LARGE_GROUP))
    n = sizes[group[homes]]
    ends = np.cumsum(n)
    left = np.repeat(homes, n)
    right = np.arange(len(left)) - np.repeat(ends - n, n) + np.repeat(starts[group[homes]], n)
    near = (left != right) & (np.bitwise_count((values[left] ^ values[right]).view(np.uint64)) <= max_bits)
    found.append((values[left[near]], values[right[near]]))
    return tuple(np.concatenate(side) for side in zip(*found))


def fingerprint_links(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """(src, dst): enough pairs of near fingerprints that all fingerprints linked at max_bits stay connected.

    An anchor with many fingerprints is split into cells: its homes into parts
    by hash and its visitors likewise, each part of homes meeting each part of
    visitors, so no task gets all of it.
    """
    if not 0 <= max_bits <= MOST_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MOST_BITS}")
    placed = at_anchors(distinct)
    crowded = (placed.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > SPLIT_GROUP)
               .select("anchor", F.ceil(F.col("n") / SPLIT_GROUP).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), parts)
    every = F.explode(F.sequence(F.lit(0).cast("long"), parts.cast("long") - 1))
    placed = placed.join(crowded, "anchor", "left")
    visitors = placed.select("anchor", every.alias("row"), own.alias("column"), F.lit(False).alias("home"), "fingerprint")
    homes = placed.filter("home").select("anchor", own.alias("row"), every.alias("column"), "home", "fingerprint")
    cells = (visitors.unionByName(homes)
             .withColumn("cell", F.when(F.col("row") + F.col("column") == 0, F.col("anchor"))
                         .otherwise(F.xxhash64("anchor", "row", "column")))
             .select("cell", "home", "fingerprint"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            if rest is not None:
                columns = [np.concatenate(pair) for pair in zip(rest, columns)]
            # The last group may go on in the next batch.
            cut = np.searchsorted(columns[0], columns[0][-1]) if len(columns[0]) else 0
            rest = [c[cut:] for c in columns]
            if cut:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, _compare(*(c[:cut] for c in columns), max_bits))), names=["src", "dst"])
        if rest is not None and len(rest[0]):
            yield pa.RecordBatch.from_arrays(list(map(pa.array, _compare(*rest, max_bits))), names=["src", "dst"])

    return (cells.repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(run, "src long, dst long").filter("src != dst").distinct())


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, copy, fingerprint, component, component_id) for every row of docs.

    Documents link when their fingerprints differ in max_bits bits or fewer.
    component names what links reach; component_id is the smallest doc_id in it,
    the document's own included (null ids are passed over; a component of null
    ids alone has null).  copy is a hash of the text.  Equal fingerprints are
    one node, however many documents share it.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "simhash")
    fingerprints(docs.select("doc_id", F.xxhash64("text").alias("copy"), "text"), shingle, ["doc_id", "copy"]).write.parquet(folder)
    marked = spark.read.parquet(folder)
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    linked = connected_components(fingerprint_links(nodes, max_bits)).withColumnRenamed("node", "fingerprint")
    of_label = linked.join(nodes, "fingerprint").groupBy("label").agg(F.min("least").alias("component_id"))
    merged = linked.join(of_label, "label").select("fingerprint", "label", "component_id")
    components = nodes.join(merged, "fingerprint", "left").select(
        "fingerprint", F.coalesce("label", "fingerprint").alias("component"), F.when(F.col("label").isNull(), F.col("least")).otherwise(F.col("component_id")).alias("component_id"))
    return marked.join(components, "fingerprint").select("doc_id", "copy", "fingerprint", "component", "component_id")


def one_of_each(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """docs with one row of each component: the one with the smallest doc_id (a null id only where there is no other)."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "copy")).alias("first")
    stay = (near_duplicates(docs, shingle, max_bits).groupBy("component").agg(first)
            .select(F.col("first.doc_id").alias("_id"), F.col("first.copy").alias("_copy")))
    marked = docs.withColumn("_text_hash", F.xxhash64("text"))
    same = marked["doc_id"].eqNullSafe(stay["_id"]) & (marked["_text_hash"] == stay["_copy"])
    return marked.join(stay, same, "left_semi").dropDuplicates(["doc_id", "_text_hash"]).select(*docs.columns)
