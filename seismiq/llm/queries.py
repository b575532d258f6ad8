"""The corpus jobs over a tables folder: each reads its tables, runs one operator and returns its rows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismiq.llm import byte_bpe, byte_cnn, decontaminate, language, line_rules, secrets, sharding, simhash, site_tree, token_files, word_counts
from seismiq.session import run_folder

GOOD = 0.7  # quality score from which a document counts as good


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def in_fold(divisor: int) -> Column:
    """Whether a document belongs to the held-out fold: crc32 of its id as text leaves 2."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor == 2, F.lit(False))


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents outside the held-out fold."""
    docs = table(spark, sf_dir, "documents").withColumn("held_out", in_fold(4))
    parsers = language.fit_languages(docs.filter(~F.col("held_out")))
    return language.identify_language(docs.select("doc_id", "held_out", "text"), parsers, keep=["doc_id", "held_out"])


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint over four-word shingles and its component at four differing bits."""
    found = simhash.near_duplicates(table(spark, sf_dir, "documents"), shingle=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_ids(spark: SparkSession, sf_dir: str, rank_file: str | None = None) -> DataFrame:
    """Every document encoded to token ids and decoded again, as counts and digests.

    rank_file defaults to the multilingual vocabulary in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    vocabulary = byte_bpe.read_vocabulary(path)
    encoded = byte_bpe.encode_texts(table(spark, sf_dir, "documents").select("doc_id", "text"), vocabulary, keep=["doc_id"], decode=True)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's probability under a context tree and under word counts, both learned outside the held-out fold."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text", in_fold(7).alias("held_out"))
    return word_counts.score_words(docs, ~F.col("held_out"), ["doc_id", "held_out"])


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's probability of good quality, learned from the labels outside the held-out fold."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text", in_fold(4).alias("held_out"))
    network = byte_cnn.fit_quality(docs.filter(~F.col("held_out")), table(spark, sf_dir, "labels"))
    scored = byte_cnn.score_quality(docs, network, keep=["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def benchmark_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per document and benchmark item that the document holds, with the edits between them."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_items(docs, table(spark, sf_dir, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", F.inline("found"))


def training_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's shard, of 24 with near equal bytes, and its slot there."""
    placed = sharding.shard_by_bytes(table(spark, sf_dir, "documents"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    found = site_tree.extract_main_text(table(spark, sf_dir, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The secrets of every document, counted by kind and listed by place."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.fit_markov(*secrets.labelled_strings(docs))).select("doc_id", "spans")
    last_base = secrets.KINDS.index("hex")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == secrets.KINDS.index(kind))).cast("long")
    names = F.array(*map(F.lit, secrets.KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"] <= last_base)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's counts under the quality rules, and whether it is kept."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    return line_rules.apply_rules(docs, keep=["doc_id"]).drop("frequent")


def token_file_rows(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's place, length and digest in binary token files, written first and read back.

    tokenizer names a JSON file with byte-level BPE; it defaults to the one in
    the folder that the environment variable TOKENIZER_DIR names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        settings = file.read()
    folder = run_folder(spark, "token_files")
    token_files.write_token_files(table(spark, sf_dir, "documents"), folder, settings, end=2)
    stored = token_files.read_token_files(spark, folder)
    return stored.select("doc_id", "start", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
