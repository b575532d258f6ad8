"""Language identification by cross-parsing.

For each language a suffix automaton is built over a sample of labelled text.
A text is parsed greedily into the longest phrases that occur in the sample;
each phrase costs about log2(sample length) bits, so the language that needs
the fewest normalised phrases describes the text best.

The parse is a finite-state machine (a failed step closes the phrase and
starts the next one), so many texts advance together, one symbol a step.
Texts are parsed in blocks of ``BLOCK`` symbols, which bounds the steps and
adds at most one phrase per block.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seismiq.llm.text_batches import map_texts, utf8_bytes

BLOCK = 1024
SPACE = 32
_IS_LETTER_BYTE = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])


def symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letter bytes with every run of other ASCII characters as one space, and each text's start."""
    data, starts = utf8_bytes(pc.utf8_lower(texts))
    letter = _IS_LETTER_BYTE[data]
    codes = np.where(letter, data, SPACE).astype(np.uint8)
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # of a run of other characters, the first stays
    before = np.concatenate([[0], np.cumsum(keep)])
    return codes[keep], before[starts]


def suffix_automaton(sequence: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts exactly the substrings of sequence; state 0 is the start."""
    step, link, length, last = [{}], [-1], [0], 0
    for symbol in sequence:
        new = len(step)
        step.append({})
        link.append(0)
        length.append(length[last] + 1)
        state = last
        while state >= 0 and symbol not in step[state]:
            step[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = step[state][symbol]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                split = len(step)
                step.append(dict(step[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                link[target] = link[new] = split
                while state >= 0 and step[state].get(symbol) == target:
                    step[state][symbol] = split
                    state = link[state]
        last = new
    return step


class CrossParser:
    """Phrase counts of texts against the labelled sample of one language."""

    def __init__(self, sample: np.ndarray):
        self.bits = float(np.log2(max(len(sample), 2)))
        seen = np.unique(sample)
        # Bytes that the sample lacks share code 0, which no phrase contains.
        self.code = np.zeros(256, np.int32)
        self.code[seen] = np.arange(1, len(seen) + 1)
        width = len(seen) + 1
        states = suffix_automaton(self.code[sample].tolist())
        start = np.full(width, 1, np.int32)  # at the start state an unknown symbol is a phrase of its own
        for symbol, target in states[0].items():
            start[symbol] = target * width * 4
        # Elsewhere a missing step closes the phrase, and the symbol begins the next one.
        table = np.tile(start + 1, (len(states), 1))
        table[0] = start
        for state, steps in enumerate(states):
            for symbol, target in steps.items():
                table[state, symbol] = target * width * 4
        self.table = table.ravel()

    def phrases(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Phrases needed for each text (codes from ``symbols``)."""
        sizes = np.diff(starts)
        blocks = -(-sizes // BLOCK)
        text = np.repeat(np.arange(len(sizes)), blocks)
        first = np.cumsum(blocks) - blocks
        offset = (np.arange(len(text)) - first[text]) * BLOCK
        left = np.minimum(sizes[text] - offset, BLOCK)
        order = np.argsort(-left, kind="stable")
        at, left = (starts[text] + offset)[order], left[order]
        active = len(left) - np.searchsorted(left[::-1], np.arange(left[0] if len(left) else 0), side="right")
        mapped = self.code[codes]
        state, count = np.zeros(len(left), np.int32), np.zeros(len(left), np.int32)
        for step, n in enumerate(active):
            # An entry of the table is four times the next state's row, plus the phrases that end here.
            entry = self.table[state[:n] + mapped[at[:n] + step]]
            count[:n] += entry & 3
            state[:n] = entry >> 2
        count += state > 0
        return np.bincount(text[order], weights=count, minlength=len(sizes))


def fit_languages(labelled: DataFrame, sample_rows: int = 60, sample_symbols: int = 30_000) -> dict[str, CrossParser]:
    """One parser for each value of ``lang``, from the columns text and lang.

    The fit uses a bounded sample: per language the sample_rows texts that come
    first by hash (texts without letters aside), each giving at most
    sample_symbols bytes, and of those together at most sample_symbols.
    """
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text"))
    rows = (labelled.select("lang", F.substring("text", 1, sample_symbols).alias("text"))
            .filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
            .select("lang", "text", rank.alias("rank")).filter(F.col("rank") <= sample_rows).collect())
    parsers = {}
    for lang in sorted({r["lang"] for r in rows}):
        texts = [r["text"] for r in sorted(rows, key=lambda r: r["rank"]) if r["lang"] == lang]
        codes, _ = symbols(pa.array([t + " " for t in dict.fromkeys(texts)]))
        parsers[lang] = CrossParser(codes[:sample_symbols])
    return parsers


def identify_language(docs: DataFrame, parsers: dict[str, CrossParser], keep: list[str] | None = None) -> DataFrame:
    """docs with ``lang_pred`` and ``score``.

    lang_pred is the language whose sample describes the whole text with the
    fewest normalised phrases, ties by name; ``und`` with score 0 for null
    texts, texts without a letter, and when no language was learned.  score is
    the runner-up's share of both costs: 0.5 for a tie, nearer 1 the clearer
    the choice, and 1 where only one language was learned.
    """
    models = docs.sparkSession.sparkContext.broadcast(parsers)
    ascii_letter = re.compile("[A-Za-z]")

    def score(texts: pa.Array) -> dict[str, object]:
        known = models.value
        codes, starts = symbols(texts)
        letters = [bool(t) and (ascii_letter.search(t) is not None or any(map(str.isalpha, t))) for t in texts.to_pylist()]
        if not known:
            return {"lang_pred": ["und"] * len(texts), "score": np.zeros(len(texts))}
        cost = np.stack([p.phrases(codes, starts) * p.bits for p in known.values()])
        best = np.argmin(cost, axis=0)
        least = np.sort(cost, axis=0)
        share = least[1] / np.maximum(least[0] + least[1], 1e-9) if len(known) > 1 else np.ones(len(texts))
        names = list(known)
        return {"lang_pred": [names[b] if ok else "und" for b, ok in zip(best, letters)],
                "score": np.where(letters, share, 0.0)}

    return map_texts(docs, score, "lang_pred string, score double", keep)
