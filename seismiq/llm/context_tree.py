"""Language-model scores by context-tree weighting.

A byte is coded as eight binary decisions.  For every decision, each context of
0 to ``DEPTH`` preceding bytes holds a Krichevsky-Trofimov estimate, and the
weighting mixes the estimates of all depths: a context's weight against its
longer ones is its own estimate's share of the probability that both give to
the training text.  A context never seen in training has no say.

The tree holds every context of the corpus.  Contexts that end in the same two
bytes lie in one task, which works out all their longer ones; what is above
them, contexts of one byte and none, has at most 256 * 256 nodes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismiq.llm.text_batches import utf8_bytes, text_pieces
from seismiq.session import run_folder

DEPTH = 4
PIECE_BYTES = 1 << 20
PIECE_GRAMS = 1 << 18
PLACES = 1 << 20
_UPPER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte (A-Z as lower case) with the DEPTH bytes before it as one number, and where each text begins.

    Zero bytes stand before the beginning of a text.
    """
    data, starts = utf8_bytes(texts)
    n = np.diff(starts)
    padded = np.zeros(len(data) + DEPTH * len(n), np.uint8)
    at = np.arange(len(data)) + np.repeat(np.arange(1, len(n) + 1) * DEPTH, n)
    padded[at] = _UPPER[data]
    out = np.zeros(max(len(padded) - DEPTH, 0), np.int64)
    for first in range(DEPTH + 1):
        out <<= 8
        out |= padded[first:first + len(out)]
    return out[at - DEPTH], starts


def count_grams(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The distinct grams of the column text in ascending order, and how often each occurs in the rows marked training."""
    found, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for training in (True, False):
        for piece in text_pieces([rows.filter(pc.equal(rows.column("training"), training))], "text", PIECE_BYTES):
            gram, n = np.unique(grams(piece.column("text"))[0], return_counts=True)
            found.append(gram)
            counts.append(n * training)
    gram, back = np.unique(np.concatenate(found), return_inverse=True)
    return gram, np.bincount(back, np.concatenate(counts), len(gram)).astype(np.int64)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series for ln Gamma, moved up by four to be exact to 1e-9 from 0.5 on."""
    y = x + 4
    series = (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y * y * y)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3))


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural logarithm of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def weigh(key: np.ndarray, zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray | None, depths: Iterable[int]):
    """The levels of the tree at depths, deepest first, and the sums (key, zeros, ones, longer) for the next shorter one.

    A key is a context and behind it, as its last byte, the decision (the next
    byte's bits so far behind a 1).  A level has per key the probability of a
    1, the weight of this estimate against those of longer contexts, whether
    training has the key, and the place of its shorter context's key.
    """
    levels = []
    for depth in depths:
        own = both = _estimate(zeros, ones)
        stay = np.ones(len(key))
        if longer is not None:
            stay = 1 / (1 + np.exp(np.clip(longer - own, -700, 700)))
            both = np.logaddexp(own, longer) - math.log(2)
        key, up = np.unique(key & (1 << 8 * depth) - 1, return_inverse=True)
        levels.append(((ones + 0.5) / (zeros + ones + 1), stay, zeros + ones > 0, up))
        # What training lacks adds 0 to each sum.
        zeros, ones, longer = (np.bincount(up, x, len(key)) for x in (zeros, ones, both))
    return levels, (key, zeros, ones, longer)


def mix(levels: list, last: np.ndarray, mixed: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """From the shortest of levels to the deepest: per key the probability of a 1 if no longer context is known, else
    the part of it that is settled and the weight left for longer contexts.  The arguments are those of the level above."""
    for one, stay, seen, up in reversed(levels):
        last, mixed, left = last[up], mixed[up], left[up]
        last, mixed, left = (np.where(seen, mixed + left * one, last), np.where(seen, mixed + left * stay * one, last),
                             np.where(seen, left * (1 - stay), 0.0))
    return last, mixed, left


def _decisions(gram: np.ndarray, n: np.ndarray) -> Iterator[tuple]:
    """For each of a byte's eight bits: the bit, each gram's place among the deepest keys, and what ``weigh`` gives for contexts of two bytes or more."""
    for j in range(8):
        byte = gram & 255
        bit = byte >> 7 - j & 1
        key, back = np.unique(gram - byte | 1 << j | byte >> 8 - j, return_inverse=True)
        zeros, ones = np.bincount(back, n * (1 - bit), len(key)), np.bincount(back, n * bit, len(key))
        yield bit, back, *weigh(key, zeros, ones, None, range(DEPTH, 1, -1))


def _whole_endings(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(gram, n) in pieces that each hold all rows of their endings, from batches in the order of ending."""
    held, least = [], PIECE_GRAMS
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= least:
            rows = pa.Table.from_batches(held)
            ending = rows.column("ending").to_numpy()
            cut = int(np.searchsorted(ending, ending[-1]))
            if cut:
                yield rows.column("gram")[:cut].to_numpy(), rows.column("n")[:cut].to_numpy()
            held = rows.slice(cut).to_batches()
            least = max(PIECE_GRAMS, 2 * (len(rows) - cut))
    if held:
        rows = pa.Table.from_batches(held)
        yield rows.column("gram").to_numpy(), rows.column("n").to_numpy()


def gram_values(counts: DataFrame) -> DataFrame:
    """(gram, value) for every row of counts: log10 of the probability of the gram's last byte after the bytes before it.

    counts has each gram once, with n, its occurrences in the training text; n
    is 0 for grams that are only asked for.
    """
    spark = counts.sparkSession
    folder = run_folder(spark, "context-tree")
    counts.select("gram", "n").write.parquet(folder)
    ending = F.shiftright("gram", 8).bitwiseAND(F.lit(0xFFFF))
    placed = spark.read.parquet(folder).withColumn("ending", ending).repartition("ending").sortWithinPartitions("ending")

    def sums(batches):
        for gram, n in _whole_endings(batches):
            for _, _, _, above in _decisions(gram, n):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in above], names=["key", "zeros", "ones", "longer"])

    top = (placed.mapInArrow(sums, "key long, zeros double, ones double, longer double")
           .groupBy("key").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "longer")]).toArrow())
    key, *known = (top.column(c).to_numpy() for c in ("key", "zeros", "ones", "longer"))
    levels, _ = weigh(key, *known, (1, 0))
    above = np.zeros((3, 1 << 16))
    above[:, key] = mix(levels, np.full(1, 0.5), np.zeros(1), np.ones(1))
    above = spark.sparkContext.broadcast(above)

    def values(batches):
        for gram, n in _whole_endings(batches):
            total = np.zeros(len(gram))
            for bit, back, levels, (key, *_) in _decisions(gram, n):
                one = mix(levels, *above.value[:, key])[0][back]
                total += np.log10(np.where(bit == 1, one, 1 - one))
            yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(total.astype(np.float32))], names=["gram", "value"])

    return placed.mapInArrow(values, "gram long, value float")


class GramTable:
    """The values of some grams, to score texts that hold no others."""

    def __init__(self, gram: np.ndarray, value: np.ndarray):
        order = np.argsort(gram)
        self.gram, self.value = gram[order], value[order]
        self.at = np.zeros(PLACES, np.int32)
        self.at[self._place(self.gram)] = np.arange(len(gram))

    @staticmethod
    def _place(gram: np.ndarray) -> np.ndarray:
        return (gram ^ gram >> 19) & PLACES - 1

    def score(self, texts: pa.Array) -> np.ndarray:
        """log10 of each whole text's probability; 0 for null and empty texts."""
        gram, starts = grams(texts)
        at = self.at[self._place(gram)]
        # Grams may share a place; those that lost theirs are searched for.
        lost = np.flatnonzero(self.gram[at] != gram)
        at[lost] = np.searchsorted(self.gram, gram[lost])
        sums = np.concatenate([[0.0], np.cumsum(self.value[at], dtype=np.float64)])
        return sums[starts[1:]] - sums[starts[:-1]]
