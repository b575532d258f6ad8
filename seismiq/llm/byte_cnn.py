"""Document quality by a small convolutional network over bytes, in numpy.

Learned filters look at WIDTH bytes at a time, all over the document.  Their
responses are max-pooled over overlapping chunks; the mean and the maximum over
all chunks give one probability.  The network is fitted on a bounded sample of
labelled documents and then scores every document in whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismiq.llm.text_batches import map_texts, utf8_bytes

WIDTH = 8
STRIDE = 2
BLOCK = 256  # a chunk is two neighbouring blocks, so chunks overlap by half
FILTERS = 16
PART_BLOCKS = 1024


class ByteNetwork:
    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.weights = {
            "filters": rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32),
            "bias": np.zeros(FILTERS, np.float32),
            "mean": rng.normal(0, 0.1, FILTERS).astype(np.float32),
            "most": rng.normal(0, 0.1, FILTERS).astype(np.float32),
            "base": np.zeros(1, np.float32),
        }

    @staticmethod
    def blocks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's bytes in rows of BLOCK, with zeros after the text and the next WIDTH bytes at the row's end; rows per text."""
        data, starts = utf8_bytes(texts)
        sizes = np.diff(starts)
        rows = np.maximum(1, -(-sizes // BLOCK))
        first = (np.cumsum(rows) - rows) * BLOCK
        flat = np.zeros(rows.sum() * BLOCK + WIDTH, np.uint8)
        flat[np.arange(len(data)) + np.repeat(first - starts[:-1], sizes)] = data
        out = np.lib.stride_tricks.sliding_window_view(flat, BLOCK + WIDTH)[::BLOCK].copy()
        out[np.cumsum(rows) - 1, BLOCK:] = 0
        return out, rows

    def pool(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per block and filter the largest response (0 at least), and its place."""
        w = self.weights
        best, place = [], []
        for at in range(0, len(blocks), PART_BLOCKS):
            part = blocks[at:at + PART_BLOCKS]
            response = w["filters"][0][part[:, 0:BLOCK:STRIDE]]
            for k in range(1, WIDTH):
                response += w["filters"][k][part[:, k:k + BLOCK:STRIDE]]
            place.append(response.argmax(axis=1))
            best.append(response.max(axis=1))
        return np.maximum(np.concatenate(best) + w["bias"], 0), np.concatenate(place) * STRIDE

    @staticmethod
    def chunks(best: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per chunk the block that gives each filter's maximum; chunks per text, and each text's first."""
        n = np.maximum(rows - 1, 1)
        first = np.cumsum(n) - n
        left = np.arange(n.sum()) + np.repeat(np.cumsum(rows) - rows - first, n)
        right = left + np.repeat(rows > 1, n)
        return np.where(best[right] > best[left], right[:, None], left[:, None]), n, first

    def probability(self, texts: pa.Array) -> np.ndarray:
        blocks, rows = self.blocks(texts)
        best, _ = self.pool(blocks)
        return self._combine(best, rows)[0]

    def _combine(self, best: np.ndarray, rows: np.ndarray):
        winner, n, first = self.chunks(best, rows)
        value = np.take_along_axis(best, winner, axis=0)
        mean = np.add.reduceat(value, first, axis=0) / n[:, None]
        most = np.maximum.reduceat(value, first, axis=0)
        logit = mean @ self.weights["mean"] + most @ self.weights["most"] + self.weights["base"]
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30))), winner, value, mean, most, n

    def gradient(self, blocks: np.ndarray, rows: np.ndarray, label: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        best, place = self.pool(blocks)
        p, winner, value, mean, most, n = self._combine(best, rows)
        error = ((p - label) * weight / len(label)).astype(np.float32)
        text = np.repeat(np.arange(len(n)), n)
        top = value == most[text]
        to_chunk = error[text, None] * (w["mean"] / n[text, None] + w["most"] * top)
        to_chunk[value <= 0] = 0
        chunk, own = np.nonzero(to_chunk)
        block, change = winner[chunk, own], to_chunk[chunk, own]
        filters = np.zeros_like(w["filters"])
        for k in range(WIDTH):
            np.add.at(filters[k], (blocks[block, place[block, own] + k], own), change)
        return {"filters": filters, "bias": np.bincount(own, change, FILTERS), "mean": error @ mean, "most": error @ most,
                "base": error.sum(keepdims=True)}

    def fit(self, texts: list[str], label: np.ndarray, steps: int = 600, batch: int = 64, rate: float = 0.01, decay: float = 1e-4, seed: int = 7) -> None:
        """Adam on the logarithmic loss; each batch holds both labels in equal parts, weighted back to their true shares."""
        rng = np.random.default_rng(seed)
        groups = [np.flatnonzero(label == v) for v in (0, 1)]
        share = np.array([len(g) for g in groups]) / len(label)
        column = pa.array(texts)
        moment = {k: np.zeros_like(v) for k, v in self.weights.items()}
        spread = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            rows = np.concatenate([rng.choice(g, batch // 2) for g in groups])
            weight = np.repeat(2 * share, batch // 2)
            found = self.gradient(*self.blocks(column.take(pa.array(rows))), label[rows], weight)
            speed = rate * min(1, 2 * (1 - step / (steps + 1)))
            for k, g in found.items():
                g = g + decay * self.weights[k]
                moment[k] = 0.9 * moment[k] + 0.1 * g
                spread[k] = 0.99 * spread[k] + 0.01 * g * g
                change = speed * (moment[k] / (1 - 0.9 ** step)) / (np.sqrt(spread[k] / (1 - 0.99 ** step)) + 1e-7)
                self.weights[k] = (self.weights[k] - change).astype(np.float32)


def fit_quality(docs: DataFrame, labels: DataFrame, rows_per_label: int = 2000, most_bytes: int = 20_000) -> ByteNetwork | None:
    """A network fitted on the texts of docs by their quality (0 or 1) in labels, joined by doc_id; None unless both labels occur.

    The fit uses a bounded sample: per label the rows_per_label different texts
    that come first by hash, of those with at most most_bytes bytes.  Hashes
    alone are joined and ordered; only the chosen texts are moved.
    """
    hashed = docs.filter(F.octet_length("text") <= most_bytes).select("doc_id", "text", F.xxhash64("text").alias("hash"))
    marked = (hashed.select("doc_id", "hash").join(labels.filter(F.col("quality").isin(0, 1)).select("doc_id", "quality"), "doc_id")
              .select("hash", "quality").distinct())
    # Ordering the other label last, not filtering it first, lets both halves read one shuffle.
    first = [marked.orderBy(F.col("quality") != label, "hash").limit(rows_per_label).filter(F.col("quality") == label) for label in (0, 1)]
    chosen = first[0].union(first[1]).collect()
    if len({r["quality"] for r in chosen}) < 2:
        return None
    picked = docs.sparkSession.createDataFrame([(h,) for h in sorted({r["hash"] for r in chosen})], "hash long")
    texts = dict(hashed.join(F.broadcast(picked), "hash").groupBy("hash").agg(F.min("text")).collect())
    rows = sorted((texts[r["hash"]], r["quality"]) for r in chosen)
    network = ByteNetwork()
    network.fit([text for text, _ in rows], np.array([quality for _, quality in rows]))
    return network


def score_quality(docs: DataFrame, network: ByteNetwork | None, keep: list[str] | None = None) -> DataFrame:
    """docs with ``score``, the probability of good quality of the whole text.

    Null and empty texts get what the network gives a text of no bytes; without
    a network (no labels to learn from) every score is 1, which rejects nothing.
    """
    model = docs.sparkSession.sparkContext.broadcast(network)

    def score(texts: pa.Array) -> dict[str, object]:
        found = model.value.probability(texts) if model.value else np.ones(len(texts))
        return {"score": found.astype(np.float64)}

    return map_texts(docs, score, "score double", keep)
