"""Benchmark items in documents, also with small changes.

An item with a budget of k edits is split into k + 1 pieces; a passage within
the budget holds at least one piece unchanged.  An automaton finds all pieces
of all items in one pass over a document, and Myers' bit-parallel edit distance
checks the text around each hit.
"""

from __future__ import annotations

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismiq.llm.text_batches import map_texts

ITEM_BLOCK_BYTES = 4 << 20


def normalise(text: str | None) -> str:
    """Lower case, with one space for white space of any kind and length."""
    return " ".join((text or "").lower().split())


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """The item in budget + 1 parts of near equal length, with their places."""
    cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def least_edits(item: str, passage: str) -> int:
    """Fewest single-character edits between item and any part of passage (Myers' bit-parallel recurrence)."""
    last = 1 << len(item) - 1
    every = (last << 1) - 1
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    up, down, edits = every, 0, len(item)
    best = edits
    for c in passage:
        match = places.get(c, 0)
        diagonal = ((match & up) + up ^ up) | match | down
        rise = down | every & ~(diagonal | up)
        fall = up & diagonal
        if rise & last:
            edits += 1
        elif fall & last:
            edits -= 1
        best = min(best, edits)
        rise, fall = rise << 1 & every, fall << 1 & every
        up = fall | every & ~(diagonal | rise)
        down = rise & diagonal
    return best


class ItemFinder:
    def __init__(self, items: list[tuple[int, str]], edits_share: float, min_chars: int = 1):
        self.items = [(item_id, text, int(len(text) * edits_share)) for item_id, text in items if len(text) >= min_chars]
        self.lines: dict[str, list[int]] = {}  # the shorter items
        for item_id, text in items:
            if 0 < len(text) < min_chars:
                self.lines.setdefault(text, []).append(item_id)
        self.automaton = None

    def __getstate__(self):
        return {"items": self.items, "lines": self.lines, "automaton": None}

    def _build(self) -> ahocorasick.Automaton:
        of_piece: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text, budget) in enumerate(self.items):
            for at, piece in pieces(text, budget):
                of_piece.setdefault(piece, []).append((number, at))
        automaton = ahocorasick.Automaton()
        for piece, places in of_piece.items():
            automaton.add_word(piece, (len(piece), places))
        automaton.make_automaton()
        return automaton

    def find(self, text: str | None) -> list[tuple[int, int]]:
        """(item id, edits) of every item that the text holds within its budget, or has as a line if it is short, by id."""
        short = {i for line in text.split("\n") for i in self.lines.get(normalise(line), ())} if text and self.lines else set()
        return sorted([*self._find_long(text), *((i, 0) for i in short)])

    def _find_long(self, text: str | None) -> list[tuple[int, int]]:
        text, tried, found = normalise(text), set(), {}
        if not text or not self.items:
            return []
        if self.automaton is None:
            self.automaton = self._build()
        for end, (size, places) in self.automaton.iter(text):
            for number, at in places:
                _, item, budget = self.items[number]
                # Passages that start within one band are checked together, once.
                width = budget + 1
                band = (end + 1 - size - at) // width
                if found.get(number) == 0 or (number, band) in tried:
                    continue
                tried.add((number, band))
                edits = least_edits(item, text[max(0, band * width - budget):(band + 1) * width + len(item) + 2 * budget])
                if edits <= budget:
                    found[number] = min(edits, found.get(number, edits))
        return [(self.items[number][0], edits) for number, edits in found.items()]


def find_items(docs: DataFrame, benchmark: DataFrame, edits_share: float = 0.05, min_chars: int = 40,
               keep: list[str] | None = None) -> DataFrame:
    """docs with ``found``, the items (item_id, edits) whose text the document holds, in any place.

    An item counts as held when some passage of the whole text differs from it
    by at most edits_share of its length, case and white space aside.  Items
    shorter than min_chars occur within sentences by chance, so they are held
    only where they make up a whole line.  Items without an id or a text are
    held by nothing, and null and empty documents hold nothing.
    Items are taken in blocks of bounded size, one pass over the documents each.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").filter(F.col("item_id").isNotNull() & F.col("text").isNotNull())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // ITEM_BLOCK_BYTES) or 1
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() != "found"]
    found = docs.select(*dict.fromkeys([*kept, "text"]))
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        texts = sorted({(r["item_id"], normalise(r["text"])) for r in rows})
        shared = spark.sparkContext.broadcast(ItemFinder(texts, edits_share, min_chars))

        def search(texts: pa.Array, finder=shared) -> dict[str, object]:
            return {f"found_{block}": [[{"item_id": i, "edits": e} for i, e in finder.value.find(t)] for t in texts.to_pylist()]}

        found = map_texts(found, search, f"found_{block} array<struct<item_id: long, edits: int>>",
                          found.columns if block < blocks - 1 else [c for c in found.columns if c != "text" or "text" in kept])
    return found.select(*kept, F.concat(*[f"found_{b}" for b in range(blocks)]).alias("found"))
