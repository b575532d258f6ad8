"""Quality rules: word and symbol counts, repetition, and lines that many documents of a host share.

Everything is DataFrame expressions and aggregates.  A host is a document's
source.  Lines found in more than ``most_share`` of a host's different texts,
and in more than ``most_docs``, are boilerplate: they are removed, and a document that loses most of its text this
way is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"


def _let(value: Column, body) -> Column:
    """body(value), with value computed once."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACES, -1), "")


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of three words found twice or more, the first time included."""
    def in_windows(w: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
        return F.when(F.size(w) > 3, _let(hashes, covered)).otherwise(0)

    def covered(h: Column) -> Column:
        placed = F.sort_array(F.arrays_zip(h.alias("h"), F.sequence(F.lit(0), F.size(h) - 1).alias("at")))
        return F.when(F.size(F.array_distinct(h)) < F.size(h), _let(placed, count)).otherwise(0)

    def count(s: Column) -> Column:
        # Equal windows stand together, so a repeated one has a neighbour like it.
        again = F.filter(s, lambda x, i: F.coalesce(x["h"] == F.get(s, i - 1)["h"], F.lit(False)) | F.coalesce(x["h"] == F.get(s, i + 1)["h"], F.lit(False)))
        return F.size(F.array_distinct(F.flatten(F.transform(again, lambda x: F.sequence(x["at"], x["at"] + 2)))))

    return _let(words, in_windows)


def lines_of(text: Column) -> Column:
    """The lines that have a word."""
    return F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def line_key(line: Column) -> Column:
    """Hash of a line without regard to case, digits and white space."""
    return F.xxhash64(F.regexp_replace(F.lower(line), r"[\x20\x09-\x0D0-9]+", " "))


def distinct_lines(lines: Column) -> Column:
    """The lines as (key, chars), each once."""
    return F.array_distinct(F.transform(lines, lambda line: F.struct(line_key(line).alias("key"), F.char_length(line).alias("chars"))))


def frequent_lines(docs: DataFrame, most_docs: int, most_share: float) -> DataFrame:
    """(doc_id, source, copy, frequent, removed): per document with such lines their keys and characters.

    copy is the text's hash: rows that agree in all three are one document here.
    """
    lines = docs.select("doc_id", "source", F.xxhash64("text").alias("copy"), F.inline(distinct_lines(lines_of(F.col("text")))))
    # A text counts once for a line, however many copies it has and however long its digits and white space are there.
    common = (lines.select("source", "copy", "key").distinct().groupBy("source", "key").agg(F.count(F.lit(1)).alias("docs")).filter(F.col("docs") > most_docs)
              .select(F.col("source").alias("host"), F.col("key").alias("common"), "docs"))
    hosts = docs.select("source", F.xxhash64("text").alias("copy")).distinct().groupBy("source").agg(F.count(F.lit(1)).alias("texts"))
    common = common.join(hosts, F.col("host").eqNullSafe(F.col("source")) & (F.col("docs") > most_share * F.col("texts"))).select("host", "common")
    return (lines.join(common, F.col("source").eqNullSafe(F.col("host")) & (F.col("key") == F.col("common")))
            # Lines that differ in digits and white space alone are one key, but each of them goes.
            .groupBy("doc_id", "source", "copy", "key").agg(F.aggregate(F.collect_set("chars"), F.lit(0), lambda n, chars: n + chars).alias("chars"))
            .groupBy("doc_id", "source", "copy").agg(F.collect_list("key").alias("frequent"), F.sum("chars").alias("removed")))


def apply_rules(docs: DataFrame, most_docs: int = 5, most_share: float = 0.01, least_left: float = 0.3, keep: list[str] | None = None) -> DataFrame:
    """docs with the rules' counts, base_failed, kept, and frequent (keys of lines to remove).

    A document fails the base rules with fewer than 50 words, or with more than
    half of them in repeated windows.  It is kept if it passes them and at
    least least_left of the characters of its distinct lines stay.  Null texts
    count as empty.  keep names the columns of docs to carry along (default:
    all but those computed here).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    new = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "frequent"]
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    parts = docs.select(*kept, F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.xxhash64("text").alias("_copy"),
                        F.regexp_count(text, F.lit(SYMBOLS)).alias("_symbols"), words_of(text).alias("_words"), lines_of(text).alias("_lines"))
    counts = F.struct(*[c.cast("long").alias(n) for n, c in (
        ("n_words", F.size("_words")), ("word_chars", F.char_length(F.array_join("_words", ""))), ("n_symbols", F.col("_symbols")),
        # A line that equals an earlier one adds nothing to the distinct lines.
        ("n_dup_lines", F.size("_lines") - F.size(F.array_distinct("_lines"))), ("n_repeat_words", repeated_words(F.col("_words"))),
        ("line_chars", F.aggregate(distinct_lines(F.col("_lines")), F.lit(0), lambda n, line: n + line["chars"])))])
    measured = parts.select(*kept, "_id", "_source", "_copy", counts.alias("_n"))
    common = frequent_lines(docs, most_docs, most_share)
    joined = measured.join(common.select("copy", "frequent", "removed", F.col("doc_id").alias("_doc"), F.col("source").alias("_host")),
                           (F.col("_copy") == F.col("copy")) & F.col("_id").eqNullSafe(F.col("_doc")) & F.col("_source").eqNullSafe(F.col("_host")), "left")
    failed = (F.col("_n.n_words") < 50) | (100 * F.col("_n.n_repeat_words") > 50 * F.col("_n.n_words"))
    depleted = F.coalesce(F.col("_n.line_chars") - F.col("removed") < least_left * F.col("_n.line_chars"), F.lit(False))
    return joined.select(*kept, *[F.col(f"_n.{c}").alias(c) for c in new[:5]], failed.alias("base_failed"), (~failed & ~depleted).alias("kept"),
                         F.coalesce("frequent", F.array().cast("array<long>")).alias("frequent"))


def remove_lines(ruled: DataFrame) -> DataFrame:
    """ruled (from ``apply_rules``, with text) without the lines whose keys frequent lists."""
    left = F.filter(F.split("text", "\n", -1), lambda line: ~F.array_contains("frequent", line_key(line)))
    return ruled.withColumn("text", F.when(F.size("frequent") > 0, F.array_join(left, "\n")).otherwise(F.col("text")))
