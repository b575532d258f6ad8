"""Arrow batches of texts as flat byte arrays, in pieces of bounded size.

Every operator that works on whole texts in Python goes through ``map_texts``:
Spark deals the rows, each task sees its rows in pieces of a few megabytes of
text, and only the columns asked for come back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

PIECE_BYTES = 4 << 20


def text_pieces(batches: Iterable[pa.RecordBatch | pa.Table], column: str, max_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch | pa.Table]:
    """The rows of the batches, cut so that a piece holds about max_bytes of text; one longer text is a piece of its own.

    For a column of arrays the pieces hold about max_bytes elements.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        values = batch.column(column)
        length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        sizes = np.asarray(pc.fill_null(length(values), 0))
        part = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and where each begins (one more entry for the end); null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or starts[0] == starts[-1]:
        return np.zeros(0, np.uint8), starts - starts[0]
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def gather(starts: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs that begin at starts in a flat array: the places of the runs numbered index, one after another, and where each begins there."""
    length = starts[index + 1] - starts[index]
    ends = np.concatenate([[0], np.cumsum(length)])
    return np.arange(ends[-1]) + np.repeat(starts[index] - ends[:-1], length), ends


def map_texts(docs: DataFrame, score: Callable[[pa.Array], dict[str, object]], added: str,
              keep: list[str] | None = None, column: str = "text", max_bytes: int = PIECE_BYTES) -> DataFrame:
    """docs with the columns that score computes from the text column.

    added is the schema of the new columns; score gets a piece of the column
    and returns an array or list for each of them.  keep names the columns of
    docs to carry along (default: all); a new column replaces a carried one of
    the same name, whatever its case.
    """
    new = T._parse_datatype_string(added)
    taken = {f.name.lower() for f in new.fields}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in taken]
    source = docs.select(*kept, *([] if column in kept else [column]))
    schema = T.StructType([source.schema[c] for c in kept] + new.fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches, column, max_bytes):
            values = score(piece.column(column))
            arrays = [piece.column(c).cast(arrow.field(c).type) for c in kept]
            arrays += [v if isinstance(v := values[f.name], pa.Array) else pa.array(v, arrow.field(f.name).type)
                       for f in new.fields]
            yield pa.RecordBatch.from_arrays(arrays, names=arrow.names)

    return source.mapInArrow(run, schema)
