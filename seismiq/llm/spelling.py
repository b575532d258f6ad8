"""Spelling variants: words one edit apart, and the common form that a rare one stands for.

Pairs are found by asymmetric chunks.  The shorter word of a pair gives two
disjoint chunks, each half as long as the word; the other gives its grams of
that length with their places.  One edit leaves one of the chunks whole and
moves it by one place at most, so each pair meets in an equi-join on gram and
place, within a shift of one.  The edit distance then decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismiq.session import run_folder, work_root

LETTER = r"[A-Za-zÀ-ÿ]"
# Words that share a chunk are compared in parts of about this many.
PART_WORDS = 2_000


def lower_ascii(text: Column | str) -> Column:
    """A-Z in lower case, all else as it is."""
    text = F.col(text) if isinstance(text, str) else text
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def words_of(docs: DataFrame, least_length: int = 6) -> DataFrame:
    """(doc_id, word): every run of letters of the whole texts, repeats included, with A-Z in lower case.

    Runs shorter than least_length are left out; null and empty texts have no words.
    """
    runs = F.regexp_extract_all("text", F.lit(f"{LETTER}{{{least_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("_run")).select("doc_id", lower_ascii("_run").alias("word"))


def count_words(words: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """(word, n) for the distinct words with at least that many code points and occurrences; null is no word."""
    return (words.filter(F.char_length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= least_count))


def near_words(counted: DataFrame) -> DataFrame:
    """(word, near, near_n): every ordered pair of words that differ by one inserted, deleted or replaced code point.

    counted has the distinct words, of two code points or more, as (word, n).
    A chunk that very many words share is dealt to several tasks, each with a
    part of those words.
    """
    size = F.char_length("word")
    half = F.floor(size / 2).cast("int")
    places = F.explode(F.array(F.lit(0), size - half)).alias("place")
    chunks = (counted.select("word", "n", size.alias("length"), half.alias("half"), places)
              .select("word", "n", "length", "place", F.col("word").substr(F.col("place") + 1, F.col("half")).alias("gram")))

    # Partners are as long as the word that gives the chunks, or longer by one; only then has a chunk room to move.
    partner = (counted.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(F.array(F.lit(0), F.lit(1))).alias("longer"))
               .withColumn("length", F.char_length("near") - F.col("longer"))
               .withColumn("half", F.floor(F.col("length") / 2).cast("int"))
               .withColumn("place", F.explode(F.array(F.lit(0), F.col("length") - F.col("half"))))
               .withColumn("shift", F.explode(F.sequence(F.lit(0), F.col("longer")))))
    grams = partner.select("near", "near_n", "length", "place", F.col("near").substr(F.col("place") + F.col("shift") + 1, F.col("half")).alias("gram"))

    key = ["length", "place", "gram"]
    crowded = (chunks.groupBy(*key).agg(F.count(F.lit(1)).alias("words")).filter(F.col("words") > PART_WORDS)
               .select(*key, F.ceil(F.col("words") / PART_WORDS).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    chunks = chunks.join(crowded, key, "left").withColumn("part", F.pmod(F.hash("word"), parts)).drop("parts")
    grams = grams.join(crowded, key, "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("parts")

    # Of two equally long words both give chunks, so one order is enough.
    in_order = (F.char_length("near") > F.col("length")) | (F.col("word") < F.col("near"))
    found = (chunks.join(grams, [*key, "part"]).filter(in_order & (F.levenshtein("word", "near", 1) == 1))
             .select("word", "n", "near", "near_n").distinct())
    both = F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return found.select(F.inline(both))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where following forms from each word ends.

    forms are (word, form) without cycles, a word once.  Every round doubles
    the steps taken, so the longest chain needs few rounds.
    """
    work_root(forms.sparkSession)  # where checkpoints go
    reached = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = (reached.join(onward, "root", "left")
                   .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint())
        if reached.filter("moved").isEmpty():
            return reached.select("word", "root")
        reached = reached.select("word", "root")


def group_variants(words: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every distinct word that is long and frequent enough.

    words has a row for each occurrence.  n_near counts the words one edit
    away.  form is the commonest of them, the first in code-point order on a
    tie, if it occurs at least ratio times as often as the word; root is where
    forms lead in the end, the word itself without a form.  Repeated rows count
    each time, null words never; an empty table gives no rows.
    """
    spark = words.sparkSession
    folder = run_folder(spark, "spelling")
    count_words(words, least_length, least_count).write.parquet(f"{folder}/words")
    counted = spark.read.parquet(f"{folder}/words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(counted).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    common = -F.col("best.less") >= ratio * F.col("n")
    (counted.join(near, "word", "left")
     .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.near")).alias("form"),
             F.when(common, -F.col("best.less")).alias("form_n"))
     .write.parquet(f"{folder}/forms"))
    found = spark.read.parquet(f"{folder}/forms")
    roots = last_forms(found.filter("form IS NOT NULL").select("word", "form"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
