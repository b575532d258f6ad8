"""Text probabilities over a corpus whose words and contexts have no bound.

Documents are dealt into blocks of a few megabytes.  Each block sends every
word and every gram of the context tree once, with its count; summed counts and
the grams' values come back only for those that the block holds.  So the
shuffle carries one row per block and word or gram, and no task needs the whole
vocabulary or the whole tree.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seismiq.llm.context_tree import GramTable, count_grams, gram_values
from seismiq.llm.text_batches import text_pieces
from seismiq.session import run_folder

BLOCK_BYTES = 8 << 20
PIECE_BYTES = 1 << 20
END = b""  # stands for the end of a text; no word is empty


def tokens(text: str | None) -> list[bytes]:
    """The words between white space (ASCII) with A-Z as lower case, then the end."""
    return [*(text or "").encode().lower().split(), END]


def word_key(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) - (1 << 63)


def in_blocks(docs: DataFrame) -> DataFrame:
    """docs with ``block``: as many blocks as shuffle partitions, or more if a block would exceed BLOCK_BYTES."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BLOCK_BYTES))
    return docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))


def count_blocks(docs: DataFrame) -> DataFrame:
    """(block, is_gram, key, n) from the columns block, text and training: each block's words and grams.

    key is a word's 64-bit hash or the gram, n its occurrences in the block's training rows.
    """
    def per_block(rows: pa.Table) -> pa.Table:
        learned, others = Counter(), set()
        for text, training in zip(rows.column("text"), rows.column("training").to_pylist()):
            (learned if training else others).update(tokens(text.as_py()))
        words = [*learned, *(others - learned.keys())]
        gram, n = count_grams(rows)
        size = len(words) + len(gram)
        return pa.table({"block": np.full(size, rows.column("block")[0].as_py(), np.int64), "is_gram": np.arange(size) >= len(words),
                         "key": np.concatenate([np.fromiter(map(word_key, words), np.int64, len(words)), gram]),
                         "n": np.concatenate([np.fromiter((learned[w] for w in words), np.int64, len(words)), n])})

    return docs.select("block", "text", "training").groupBy("block").applyInArrow(per_block, "block long, is_gram boolean, key long, n long")


def count_words(counted: DataFrame) -> DataFrame:
    """(block, word, count, first) from ``count_blocks``.

    word is a 64-bit hash, count the word's occurrences in all training rows,
    and first marks one of the word's rows.  Words without any are left out.
    """
    of_word = Window.partitionBy("word")
    found = counted.filter("not is_gram").select("block", F.col("key").alias("word"), "n")
    return (found.select("block", "word", F.sum("n").over(of_word).alias("count"), (F.col("block") == F.min("block").over(of_word)).alias("first"))
            .filter("count > 0"))


def score_words(docs: DataFrame, training: Column, keep: list[str]) -> DataFrame:
    """The columns keep, n_tokens, n_known, train_tokens, base_score and score for every row of docs.

    base_score adds log10((c + 1) / (N + V + 1)) over a text's tokens: c is the
    token's count, N that of all tokens and V that of distinct ones in the
    training rows.  score is the text's log10 probability under the context
    tree of the training rows.  Null texts count as empty: their one token is
    the end.
    """
    spark = docs.sparkSession
    blocks = in_blocks(docs.withColumn("training", training))
    folder = run_folder(spark, "word-counts")
    count_blocks(blocks).write.parquet(f"{folder}/blocks")
    counted = spark.read.parquet(f"{folder}/blocks")
    count_words(counted).write.parquet(f"{folder}/words")
    counts = spark.read.parquet(f"{folder}/words")
    grams = counted.filter("is_gram").select("block", F.col("key").alias("gram"), "n")
    values = gram_values(grams.groupBy("gram").agg(F.sum("n").alias("n")))
    known = (counts.select("block", F.lit(False).alias("is_gram"), F.col("word").alias("key"), F.log10(F.col("count") + 1.0).alias("value"))
             .unionByName(grams.join(values, "gram").select("block", F.lit(True).alias("is_gram"), F.col("gram").alias("key"), F.col("value").cast("double"))))
    total, distinct = counts.filter("first").agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    schema = docs.select(*keep).schema.add("n_tokens", "long").add("n_known", "long").add("word_log", "double").add("score", "double")

    def per_block(rows: pa.Table, known: pa.Table) -> pa.Table:
        is_gram, key, values = (known.column(c).to_numpy() for c in ("is_gram", "key", "value"))
        logs = dict(zip(key[~is_gram].tolist(), values[~is_gram].tolist()))
        table = GramTable(key[is_gram], values[is_gram])

        class Values(dict):
            def __missing__(self, word: bytes) -> float:
                self[word] = value = logs.get(word_key(word), 0.0)
                return value

        value = Values().__getitem__
        n, n_known, word_log = [], [], []
        for text in rows.column("text"):
            values = list(map(value, tokens(text.as_py())))
            n.append(len(values))
            n_known.append(len(values) - values.count(0.0))
            word_log.append(sum(values))
        pieces = text_pieces([rows], "text", PIECE_BYTES)
        scores = np.concatenate([np.zeros(0), *(table.score(piece.column("text")) for piece in pieces)])
        out = rows.select(keep)
        for name, column in (("n_tokens", n), ("n_known", n_known), ("word_log", word_log), ("score", scores)):
            out = out.append_column(name, pa.array(column))
        return out

    scored = (blocks.select(*keep, "text", "block").groupBy("block")
              .cogroup(known.groupBy("block")).applyInArrow(per_block, schema))
    least = float(np.log10(total + distinct + 1))
    return scored.select(*keep, "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                         (F.col("word_log") - F.col("n_tokens") * least).alias("base_score"), "score")
