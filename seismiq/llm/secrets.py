"""Secrets in texts: patterns, and character Markov models for what patterns miss.

Everything is DataFrame expressions.  Three patterns find assignments, access
keys and hexadecimal strings.  Other tokens of 16 characters or more with a letter are
compared under two Markov models of characters, one of random strings and one
of ordinary identifiers; a token whose log-likelihood ratio favours the random
model is a secret too.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = "AKIA[A-Z0-9]+"
HEX = "[0-9a-f]{32,}"  # the same strings as runs of any length, of which 32 characters or more count
TOKEN = r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{16,}"
REDACTED = "[REDACTED]"
TABLE = 128  # characters by code; those of TOKEN are all below


def _let(value: Column, body) -> Column:
    """body(value), with value computed once."""
    return F.transform(F.array(value), body)[0]


def _spans(text: Column, pattern: str, kind: str, wanted) -> Column:
    """Spans (start, kind, end, value) of the pattern's matches, those that wanted(match) accepts; code points, end exclusive."""
    def place(found: Column) -> Column:
        # What stands between the matches gives their places; the text is split once, not once a match.
        steps = _let(F.split(text, pattern, -1), lambda between: F.transform(
            found, lambda m, i: F.struct(F.char_length(between[i]).alias("gap"), m.alias("value"))))
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>").alias("out"))

        def add(done: Column, step: Column) -> Column:
            begin = done["at"] + step["gap"]
            end = begin + F.char_length(step["value"])
            span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), step["value"].alias("value"))
            return F.struct(end.alias("at"), F.when(wanted(step["value"]), F.concat(done["out"], F.array(span))).otherwise(done["out"]).alias("out"))

        return F.aggregate(steps, start, add, lambda done: done["out"])

    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) > 0, place(found)).otherwise(none))


def _pairs(strings: DataFrame) -> DataFrame:
    """(pair, n): how often each character follows each other one in the column value."""
    at = F.explode(F.sequence(F.lit(1), F.length("value") - 1))
    return (strings.filter(F.length("value") > 1).select("value", at.alias("i"))
            .groupBy((F.ascii(F.substr("value", F.col("i"), F.lit(1))) * TABLE + F.ascii(F.substr("value", F.col("i") + 1, F.lit(1)))).alias("pair"))
            .agg(F.count(F.lit(1)).alias("n")))


def labelled_strings(docs: DataFrame, sample_rows: int = 2000) -> tuple[DataFrame, DataFrame]:
    """Random strings and ordinary identifiers to learn from.

    Both come from the sample_rows different texts that are first by hash:
    digests of the texts, in the alphabets in which keys are written, and the
    texts' own words of eight characters or more, those with a secret's form
    aside.  The hashes are chosen alone, so only the chosen texts are moved, and
    a text with many copies counts once.
    """
    hashed = docs.select("text", F.xxhash64("text").alias("hash")).filter(F.col("text").isNotNull())
    last = hashed.select("hash").distinct().orderBy("hash").limit(sample_rows).agg(F.max("hash")).first()[0]
    sample = hashed.filter(F.col("hash") <= F.lit(last).cast("long")).groupBy("hash").agg(F.min("text").alias("text"))
    digest = F.sha2("text", 256)
    base64 = F.base64(F.unhex(digest))
    random = sample.select(F.explode(F.array(digest, F.upper(digest), base64, base64, F.translate(base64, "+/", "-_"))).alias("value"))
    words = sample.select(F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z0-9+/_=-]{8,}"), F.lit(0))).alias("value"))
    return random, words.filter(~F.col("value").rlike(f"^(?:{HEX}|{ACCESS})$") & ~F.col("value").rlike(r"[0-9].*[A-Za-z].*[0-9].*[A-Za-z]"))


def fit_markov(random: DataFrame, ordinary: DataFrame) -> list[float]:
    """Per pair of characters log2 of how much likelier the second follows the first in a random string; at most TABLE squared rows are collected."""
    usual = 64  # characters that keys are written in
    counts = [{r["pair"]: r["n"] for r in _pairs(s).filter(F.col("pair") < TABLE * TABLE).collect()} for s in (random, ordinary)]

    def log_ratio() -> list[Column]:
        rows = []
        for first in range(TABLE):
            totals = [sum(c.get(first * TABLE + k, 0) for k in range(TABLE)) for c in counts]
            rows += [((counts[0].get(first * TABLE + k, 0) + 1) * (totals[1] + usual)) / ((counts[1].get(first * TABLE + k, 0) + 1) * (totals[0] + usual))
                     for k in range(TABLE)]
        return rows

    from math import log2
    return [round(log2(x), 3) for x in log_ratio()]


def find_secrets(docs: DataFrame, ratios: list[float], least_ratio: float = 0.5) -> DataFrame:
    """docs with ``spans``, an array of (start, kind, end, value) in the order of start and kind.

    kind is a place in KINDS.  A random span's mean log2 ratio per character is
    least_ratio or more, and it overlaps no span of the patterns.  Null and
    empty texts have no spans.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")

    def random_enough(token: Column) -> Column:
        start = F.struct(F.lit(0.0).alias("sum"), F.lit(None).cast("int").alias("last"))

        def add(done: Column, character: Column) -> Column:
            ratio = F.when(done["last"].isNull(), 0.0).otherwise(F.get(table, done["last"] * TABLE + F.ascii(character)))
            return F.struct((done["sum"] + ratio).alias("sum"), F.ascii(character).alias("last"))

        # Split into characters once: the work grows with the token's length, however long it is.
        total = F.aggregate(F.split(token, ""), start, add, lambda done: done["sum"])
        return total >= least_ratio * (F.char_length(token) - 1)

    value = lambda match: F.char_length(F.regexp_extract(match, ASSIGN, 2)) >= 8
    base = F.concat(_spans(text, ASSIGN, "assign", value), _spans(text, ACCESS, "access", lambda m: F.char_length(m) >= 16),
                    _spans(text, HEX, "hex", lambda m: F.lit(True)))
    added = _spans(text, TOKEN, "random", random_enough)

    def joined(found: Column) -> Column:
        free = lambda new: ~F.exists(found[0], lambda old: (old["start"] < new["end"]) & (new["start"] < old["end"]))
        return F.array_sort(F.concat(found[0], F.filter(found[1], free)))

    return docs.withColumn("spans", _let(F.array(base, added), joined))


def redact(found: DataFrame) -> DataFrame:
    """found (from ``find_secrets``) with every secret in text replaced by REDACTED; texts without secrets stay as they are."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(done: Column, span: Column) -> Column:
        parts = F.concat(done["parts"], F.array(F.substr("text", done["at"] + 1, span["start"] - done["at"]), F.lit(REDACTED)))
        # A span that begins inside the one before only moves the end on.
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(span["start"] >= done["at"], parts).otherwise(done["parts"]).alias("parts"))

    clean = F.aggregate("spans", start, cut, lambda done: F.concat(F.array_join(done["parts"], ""), F.substr("text", done["at"] + 1)))
    return found.withColumn("text", F.when(F.size("spans") > 0, clean).otherwise(F.col("text")))
