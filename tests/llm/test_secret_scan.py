"""Secret scans against a plain regex scan, and their time on very long texts."""

from __future__ import annotations

import hashlib
import random
import re
import time

from pyspark.sql import functions as F

from seismiq.llm import queries, secrets

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def scan(text):
    """The patterns' spans in order of start and kind, by Python's own matcher."""
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found)


def check_rows(docs, rows):
    expected = []
    for doc_id, text in docs:
        found = scan(text)
        listed = ",".join(f"{secrets.KINDS[k]}:{a}:{b}" for a, k, b in found)
        expected.append((doc_id, *[sum(k == kind for _, k, _ in found) for kind in range(3)], hashlib.sha256(listed.encode()).hexdigest()))
    assert sorted(tuple(r)[:5] for r in rows) == sorted(expected)


def test_query_matches_a_plain_scan(spark, odd_tables, tables, tmp_path):
    for folder in (odd_tables, tables):
        docs = queries.table(spark, folder, "documents").select("doc_id", "text").collect()
        check_rows(docs, queries.secret_spans(spark, folder).collect())
    # Keys made up for this test, at the edges of every rule, among the given texts, which the models learn from.
    pieces = ['Token : "abcdefgh"', "api_key=abcdefg", "apikey='12345678", "AKIA" + "Z" * 12, "AKIA" + "Z" * 11, "a0" * 16, "a0" * 15 + "b", "é", "𝄞", "\n", "secret=" * 3, " "]
    rng = random.Random(3)
    odd = [(-i, "".join(rng.choice(pieces) for _ in range(rng.randint(0, 30)))) for i in range(1, 300)]
    given = queries.table(spark, odd_tables, "documents")
    given.unionByName(spark.createDataFrame(odd, "doc_id long, text string"), allowMissingColumns=True).write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.secret_spans(spark, str(tmp_path)).filter("doc_id < 0").collect()
    check_rows(odd, found)


def test_time_grows_with_the_length_of_a_text(spark):
    # Made up: one token of a million characters, as an embedded image is, and a text of 100,000 tokens.
    rng = random.Random(6)
    image = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=1_000_000))
    tokens = " ".join("internationalization" for _ in range(100_000))
    docs = spark.createDataFrame([(1, image), (2, tokens)], "doc_id long, text string")
    ratios = secrets.fit_markov(spark.createDataFrame([("q8Zx0LmP2vRt7KwY",)], "value string"), spark.createDataFrame([("internationalization",)], "value string"))
    start = time.monotonic()
    found = {r.doc_id: r.n for r in secrets.find_secrets(docs, ratios).select("doc_id", F.size("spans").alias("n")).collect()}
    assert found[2] == 0 and time.monotonic() - start < 60
