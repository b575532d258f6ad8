"""Token ids as flat files of unsigned integers with 64-bit offsets, memory-mapped when read.

A folder of token files has parts in the order of the documents' ids.  A part
is three flat little-endian arrays: ``.tokens`` (16 bits a token where the
vocabulary allows, else 32), ``.offsets`` (64 bits, where each document begins
in the part, and where the last one ends) and ``.keys`` (the documents' 64-bit
ids; those without an id come first, as zeros).  ``parts`` lists them, a row
for each; the prefix sums of their tokens are the parts' places in the whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seismiq.llm.byte_bpe import Numbered
from seismiq.llm.text_batches import gather, text_pieces, utf8_bytes

TEXT_PIECE = 4 << 20
ENCODED_PIECE = 1 << 20
MEMO_CHUNKS = 1 << 20
MEMO_BYTES = 32 << 20
READ_TOKENS = 1 << 20


def chunk_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Places in the bytes of texts at which a pre-token begins whatever stands around, and the end of all.

    These are the texts' own starts, white space after something else, and
    signs and digits after a letter.  Only bytes that are surely one or the
    other count, so that some pre-tokens stay together.
    """
    before, here = data[:-1], data[1:]
    solid = (before > 32) & (before < 127)
    solid[1:] |= (before[1:] >= 128) & (before[:-1] == 0xC3)
    letter = (data | 32) - np.uint8(97) < 26
    white = (here == 32) | (here - np.uint8(9) < 5)
    sign = (here > 32) & (here < 127) & ~letter[1:]
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-1] = white & solid | sign & letter[:-1]
    begins[starts] = True
    return np.flatnonzero(begins)


class ChunkEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct chunk once.

    The strings of special tokens are ordinary text.
    """

    def __init__(self, settings: str, end: int):
        self.tokenizer = Tokenizer.from_str(settings)
        self.tokenizer.encode_special_tokens = True
        self.end = end
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.width = np.zeros(max(vocabulary.values()) + 1, np.int64)  # bytes of each token, a character for each
        self.width[list(vocabulary.values())] = list(map(len, vocabulary))
        self.dtype = np.dtype("<u2" if max(len(self.width), end + 1) <= 1 << 16 else "<u4")
        self._forget()

    def _forget(self) -> None:
        """Empties the memo; its first run is the end token."""
        self.memo, self.held = Numbered({"": 0}), 0
        self.ids, self.starts = np.array([self.end], self.dtype), np.array([0, 1])

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, chunks: list[str]) -> None:
        """Adds the ids of chunks.  Those from white space to something else are encoded as one text and told apart by their bytes."""
        joined = np.array([c[0] in " \t\n\v\f\r" and ("!" <= c[-1] <= "~" or c[-1].isalnum()) for c in chunks])
        order = np.argsort(~joined, kind="stable")
        chunks = [chunks[i] for i in order]
        together, alone = chunks[:joined.sum()], self._encode(chunks[joined.sum():])
        ends = np.cumsum([len(c.encode()) for c in together], dtype=np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(ends // ENCODED_PIECE)) + 1).tolist(), len(together)]
        ids = np.concatenate([np.array(i, np.int64) for a, b in zip(cuts, cuts[1:]) for i in self._encode(["".join(together[a:b])])])
        starts = np.concatenate([[0], 1 + np.searchsorted(np.cumsum(self.width[ids]), ends), len(ids) + np.cumsum([len(i) for i in alone], dtype=np.int64)])
        places, ends = gather(starts, np.argsort(order))
        self.ids = np.concatenate([self.ids, np.concatenate([ids, *alone]).astype(self.dtype)[places]])
        self.starts = np.concatenate([self.starts, self.starts[-1] + ends[1:]])
        self.held += sum(map(len, chunks))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with the end id, one after another, and where each text's begin."""
        if len(self.memo) > MEMO_CHUNKS or self.held > MEMO_BYTES:
            self._forget()
        data, starts = utf8_bytes(texts)
        cuts = chunk_starts(data, starts)
        chunks = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)]).dictionary_encode()
        known = len(self.memo)
        numbers = np.array([self.memo[c] for c in chunks.dictionary.to_pylist()], np.int64)
        if len(self.memo) > known:
            self._learn(list(islice(self.memo, known, None)))
        ends = np.searchsorted(cuts, starts[1:])
        places, bounds = gather(self.starts, np.insert(numbers[chunks.indices.to_numpy()], ends, 0))
        return self.ids[places], bounds[np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])]


@lru_cache(maxsize=1)
def _encoder(settings: str, end: int) -> ChunkEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return ChunkEncoder(settings, end)


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that all executors reach, and the folder's path there."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", folder))


def write_token_files(docs: DataFrame, folder: str, settings: str, end: int) -> None:
    """Encodes all texts and writes them below folder, in the order of doc_id, each with the token end at its end.

    settings is the JSON text of a tokenizer with byte-level pre-tokens.  Null
    and empty texts are the end token alone.  Rows of equal doc_id stand in the
    order of their texts, those without an id come first.  A task that is run
    again writes files of its own, and only the files of the attempt that
    succeeded are listed.
    """
    shared = docs.sparkSession.sparkContext.broadcast(settings)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value, end)
        task = TaskContext.get()
        name = f"{task.partitionId():06d}-{task.taskAttemptId()}"
        store, path = _store(folder)
        store.create_dir(path, recursive=True)
        documents = tokens = unnamed = 0
        with (store.open_output_stream(f"{path}/{name}.tokens") as flat, store.open_output_stream(f"{path}/{name}.offsets") as offsets,
              store.open_output_stream(f"{path}/{name}.keys") as keys):
            offsets.write(np.zeros(1, "<u8"))
            for piece in text_pieces(batches, "text", TEXT_PIECE):
                ids, starts = encoder.encode(piece.column("text"))
                flat.write(ids)
                offsets.write((starts[1:] + tokens).astype("<u8"))
                keys.write(piece.column("doc_id").fill_null(0).to_numpy().astype("<i8"))
                documents, tokens, unnamed = documents + piece.num_rows, tokens + len(ids), unnamed + piece.column("doc_id").null_count
        if documents:
            yield pa.RecordBatch.from_pylist([{"part": task.partitionId(), "name": name, "documents": documents, "unnamed": unnamed,
                                               "tokens": tokens, "bytes": encoder.dtype.itemsize}])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, "part long, name string, documents long, unnamed long, tokens long, bytes long").write.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, ids) for every document below folder.

    start counts the tokens of all documents before it; ids are its tokens as
    little-endian unsigned 32-bit integers, as ``numpy.frombuffer`` takes them.
    Files on a local or mounted disk are memory-mapped, others are read.
    """
    parts = spark.read.parquet(f"{folder}/parts")
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = parts.withColumn("base", F.coalesce(before, F.lit(0))).repartition(max(parts.count(), 1))

    def array(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
        if isinstance(store, fs.LocalFileSystem):
            return np.memmap(path, kind, "r")
        with store.open_input_file(path) as file:
            return np.frombuffer(file.read(), kind)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chain.from_iterable(b.to_pylist() for b in batches):
            store, path = _store(folder)
            flat, offsets, keys = (array(store, f"{path}/{part['name']}.{end}", kind)
                                   for end, kind in (("tokens", f"<u{part['bytes']}"), ("offsets", "<u8"), ("keys", "<i8")))
            offsets = offsets.astype(np.int64)
            cuts = [0, *(np.flatnonzero(np.diff(offsets[:-1] // READ_TOKENS)) + 1).tolist(), len(keys)]
            for a, b in zip(cuts, cuts[1:]):
                ids = flat[offsets[a]:offsets[b]].astype("<u4")
                bounds = (4 * (offsets[a:b + 1] - offsets[a])).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[a:b], pa.int64(), mask=np.arange(a, b) < part["unnamed"]), pa.array(part["base"] + offsets[a:b]),
                     pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer(bounds), pa.py_buffer(ids)])], names=["doc_id", "start", "ids"])

    return placed.mapInArrow(read, "doc_id long, start long, ids binary")
