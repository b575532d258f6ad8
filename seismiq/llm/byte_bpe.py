"""Byte-level BPE by a rank queue over linked lists.

The distinct pre-tokens of a piece of text are laid end to end as one linked
list of tokens.  Every adjacent pair that can merge is filed in the bucket of
its merge rank.  A hierarchical bitmap marks the buckets in use, so
find-first-set gives the lowest rank; its positions merge together, and
entries whose pair has changed since are skipped.  The work per merge does not
depend on the length of a pre-token, so very long ones cost no more per byte
than short ones.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from seismiq.llm.text_batches import gather, map_texts, text_pieces

# The pre-token pattern that belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pre-tokens are remembered until they are so many, or so many bytes together.
MEMO_SIZE = 250_000
MEMO_BYTES = 8 << 20
DECODED_IDS = 1 << 18  # ids decoded at a time
NONE = -1


def read_vocabulary(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token and rank a line), by rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
    return [ranks.get(i, b"") for i in range(max(ranks) + 1)]


class RankQueue:
    """Buckets of positions by rank, under a two-level bitmap of the ranks in use."""

    WORD = 1024

    def __init__(self, ranks: int):
        self.buckets: list[list[np.ndarray]] = [[] for _ in range(ranks)]
        self.words = [0] * (ranks // self.WORD + 1)
        self.top = 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        if len(ranks) == 0:
            return
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = [0, *(np.flatnonzero(np.diff(ranks)) + 1).tolist(), len(ranks)]
        for rank, start, end in zip(ranks[cuts[:-1]].tolist(), cuts, cuts[1:]):
            self.buckets[rank].append(positions[start:end])
            self.words[rank // self.WORD] |= 1 << rank % self.WORD
            self.top |= 1 << rank // self.WORD

    def pop(self) -> tuple[int, np.ndarray] | None:
        """The lowest rank in use and its positions in order; the bucket is then empty."""
        if not self.top:
            return None
        word = (self.top & -self.top).bit_length() - 1
        bits = self.words[word]
        low = (bits & -bits).bit_length() - 1
        self.words[word] = bits & (bits - 1)
        if not self.words[word]:
            self.top &= self.top - 1
        rank = word * self.WORD + low
        found, self.buckets[rank] = self.buckets[rank], []
        at = np.sort(np.concatenate(found))
        return rank, at[np.append(True, at[1:] != at[:-1])]


class Numbered(dict):
    """Numbers its keys in the order in which they are first looked up."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class BytePairEncoder:
    def __init__(self, vocabulary: list[bytes]):
        self.vocabulary = vocabulary
        rank = {token: i for i, token in enumerate(vocabulary) if token}
        self.byte_rank = np.array([rank[bytes([b])] for b in range(256)], np.int32)
        pairs = sorted((rank[t[:i]] << 32 | rank[t[i:]], r) for t, r in rank.items()
                       for i in range(1, len(t)) if t[:i] in rank and t[i:] in rank)
        self.pair_key = np.array([k for k, _ in pairs] + [1 << 62], np.int64)
        self.pair_rank = np.array([r for _, r in pairs] + [NONE], np.int32)
        # Ranks whose token can be part of a pair of lower rank: their merges may make room for an earlier one.
        self.one_by_one = np.zeros(len(vocabulary), bool)
        for half in (self.pair_key[:-1] >> 32, self.pair_key[:-1] & 0xFFFFFFFF):
            self.one_by_one[half[half > self.pair_rank[:-1]]] = True
        self.split = regex.compile(SPLIT)
        self._forget()

    def _forget(self) -> None:
        self.memo, self.held = Numbered(), 0
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pair_key, key)
        return np.where(self.pair_key[at] == key, self.pair_rank[at], NONE)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after another, and how many each word has."""
        sizes = np.array([len(w) for w in words], np.int64)
        word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        n = len(word)
        token = np.append(self.byte_rank[np.frombuffer(b"".join(words), np.uint8)], np.int32(0))
        after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
        word = np.append(word, np.int32(NONE))
        queue = RankQueue(len(self.vocabulary))
        wanted = np.full(n + 1, NONE, np.int32)  # rank under which a position is filed now; older entries are stale

        def file(at: np.ndarray) -> None:
            right = after[at]
            rank = np.where(word[at] == word[right], self._rank_of(token[at], token[right]), NONE)
            wanted[at] = rank
            queue.push(rank[rank >= 0], at[rank >= 0])

        file(np.arange(n, dtype=np.int32))
        while (found := queue.pop()) is not None:
            rank, at = found
            at = at[wanted[at] == rank]
            if len(at) == 0:
                continue
            if self.one_by_one[rank] and len(at) > 1:
                first = np.append(True, word[at[1:]] != word[at[:-1]])
                queue.push(np.full(len(at) - first.sum(), rank), at[~first])
                at = at[first]
            elif len(at) > 1 and (after[at[:-1]] == at[1:]).any():
                # Pairs that overlap, as in "aaa": in each run of them every second one merges.
                new_run = np.append(True, after[at[:-1]] != at[1:])
                run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
                at = at[(np.arange(len(at)) - run_start) % 2 == 0]
            gone = after[at]
            token[at] = rank
            wanted[gone] = NONE
            token[gone] = NONE
            after[at] = after[gone]
            before[after[at]] = at
            left = before[at]
            file(np.concatenate([at, left[left >= 0]]))
        alive = token[:n] != NONE
        return token[:n][alive].astype(np.int32), np.bincount(word[:n][alive], minlength=len(words))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and where each text's begin."""
        if len(self.memo) > MEMO_SIZE or self.held > MEMO_BYTES:
            self._forget()
        known, number, find = len(self.memo), self.memo.__getitem__, self.split.findall
        parts = [np.array(list(map(number, find(t))) if t else [], np.int32) for t in texts]
        if len(self.memo) > known:
            new = [p.encode() for p in islice(self.memo, known, None)]
            self.held += sum(map(len, new))
            ids, counts = self.merge(new)
            self.ids = np.concatenate([self.ids, ids])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])
        sizes = np.array([len(p) for p in parts], np.int64)
        index = np.concatenate([*parts, np.zeros(0, np.int32)])
        places, ends = gather(self.starts, index)
        return self.ids[places], ends[np.concatenate([[0], np.cumsum(sizes)])]


@lru_cache(maxsize=2)
def _encoder(vocabulary: tuple[bytes, ...]) -> BytePairEncoder:
    return BytePairEncoder(list(vocabulary))


@lru_cache(maxsize=2)
def _letters(vocabulary: tuple[bytes, ...]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all tokens, one after another, and where each token's begin."""
    return np.frombuffer(b"".join(vocabulary), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in vocabulary])])


def _bytes_of(ids: pa.Array, vocabulary: tuple[bytes, ...]) -> pa.Array:
    """Per list of ids the bytes that it stands for."""
    letters, starts = _letters(vocabulary)
    ids = pc.fill_null(ids, [])
    places, ends = gather(starts, ids.flatten().to_numpy())
    cuts = ends[np.concatenate([[0], np.cumsum(np.asarray(pc.list_value_length(ids)), dtype=np.int64)])]
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(letters[places])])


def encode_texts(docs: DataFrame, vocabulary: list[bytes], keep: list[str] | None = None, decode: bool = False) -> DataFrame:
    """docs with ``ids``, the token ids of the whole text; null and empty texts have none.

    Special tokens get no special treatment: their strings are ordinary text.
    With decode there is also ``decoded``, as from ``decode_ids``, in the same
    pass, so that a task needs one Python worker and not two.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def encode(texts: pa.Array) -> dict[str, object]:
        ids, starts = _encoder(shared.value).encode(texts.to_pylist())
        found = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32()))
        if not decode:
            return {"ids": found}
        parts = text_pieces([pa.record_batch([found], ["ids"])], "ids", DECODED_IDS)
        return {"ids": found, "decoded": pa.concat_arrays([_bytes_of(part.column("ids"), shared.value) for part in parts])}

    return map_texts(docs, encode, "ids array<int>" + ", decoded binary" * decode, keep)


def decode_ids(encoded: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """encoded with ``decoded``, the bytes that the column ids stands for; null ids give no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(tuple(vocabulary))
    schema = encoded.drop("decoded").schema.add("decoded", "binary")

    def decode(batches):
        for piece in text_pieces(batches, "ids", DECODED_IDS):
            names = [c for c in piece.schema.names if c != "decoded"]
            yield pa.RecordBatch.from_arrays([piece.column(c) for c in names] + [_bytes_of(piece.column("ids"), shared.value)], names=[*names, "decoded"])

    return encoded.mapInArrow(decode, schema)
