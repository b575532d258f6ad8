"""Spelling variants, the Merkle manifest and token files against brute force on small rows."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seismiq.llm import merkle, spelling, token_files


# ---------------------------------------------------------------- spelling

def one_edit(a, b):
    return a != b and (a in {b[:i] + b[i + 1:] for i in range(len(b))} or b in {a[:i] + a[i + 1:] for i in range(len(a))}
                       or len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1)


def variants(counts, ratio=5):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v is not None and counts[v] >= ratio * counts[w] else None for w, v in best.items()}

    def root(w):
        return w if form[w] is None else root(form[w])

    return sorted((w, form[w] or "", root(w), counts[w], len(near[w]), counts.get(form[w], 0)) for w in counts)


def test_variants_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "PART_WORDS", 3)  # chunks shared by more words are dealt to several tasks
    rng = random.Random(7)
    words = {"".join(rng.choice("abéß") for _ in range(rng.randint(6, 8))) for _ in range(250)}
    counts = {w: rng.choice([5, 6, 7, 40, 200, 1200]) for w in sorted(words)}
    rows = spark.createDataFrame(list(counts.items()), "word string, n int")
    rare = spark.createDataFrame([("toorare",), ("short",), (None,)], "word string")
    every = rows.select("word", F.explode(F.sequence(F.lit(1), "n"))).select("word").unionByName(rare)
    found = spelling.group_variants(every)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in found.collect()) == variants(counts)


def test_words_keep_capitals_outside_ascii(spark):
    docs = spark.createDataFrame([(1, "Straße ÉCOLES naïve-Wörter short  ÀÀÀÀÀÀ"), (2, None), (3, ""), (4, "x" * 100_000)], "doc_id long, text string")
    assert sorted((r.doc_id, r.word) for r in spelling.words_of(docs).collect()) == [
        (1, "straße"), (1, "wörter"), (1, "ÀÀÀÀÀÀ"), (1, "Écoles"), (4, "x" * 100_000)]
    assert spelling.group_variants(spelling.words_of(docs.limit(0))).collect() == []


# ---------------------------------------------------------------- manifest

def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels_of(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i:i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


@pytest.mark.parametrize("leaves", [1, 2, 16, 17, 255, 257, 4096])
def test_positions_address_the_log(leaves):
    digests = [sha(str(i)) for i in range(leaves)]
    height = merkle.height_of(leaves)
    log = merkle.append_nodes(digests, height)
    for level, nodes in enumerate(levels_of(digests)):
        for place, digest in enumerate(nodes):
            at = 64 * merkle.position(level, place, leaves, height)
            assert log[at:at + 64] == digest


def test_proofs_match_whole_trees(spark):
    ids = {"large": list(range(4_200)), "small": [5, 5, 9], "": [3], None: [None, 2]}  # more than one block, repeated rows, nulls
    rows = [(i, source, sha(str(i))) for source, of in ids.items() for i in of]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, source string, leaf string").withColumn("root", F.lit("clash")).withColumn("tree", F.lit(1))
    found = merkle.prove_rows(docs).withColumn("folded", merkle.fold("leaf")).withColumn("wrong", merkle.fold(F.sha2("leaf", 256)))
    found = found.select("doc_id", "source", "subroot", "root", "tree", "folded", "wrong", merkle.proof_digest().alias("proof")).collect()

    order = [None, "", "large", "small"]
    trees = {s: levels_of([sha(str(i)) for i in ids[s]]) for s in order}
    top = levels_of([trees[s][-1][0] for s in order])
    expected = []
    for group, source in enumerate(order):
        for place, i in enumerate(ids[source]):
            siblings = []
            for levels, at in ((trees[source], place), (top, group)):
                for nodes in levels[:-1]:
                    siblings += [d for k, d in enumerate(nodes) if k // 16 == at // 16 and k != at]
                    at //= 16
            expected.append((str(i), str(source), trees[source][-1][0], sha(*siblings)))
    assert sorted((str(r.doc_id), str(r.source), r.subroot, r.proof) for r in found) == sorted(expected)
    assert {r.root for r in found} == {r.folded for r in found} == {top[-1][0]} and all(r.wrong != r.root and r.tree == 1 for r in found)


def test_manifest_of_nothing_and_of_one_row(spark):
    one = spark.createDataFrame([(1, None, None)], "doc_id long, source string, text string").withColumn("leaf", merkle.row_digest(["doc_id", "source", "text"]))
    assert [(r.leaf, r.subroot, r.root, r.proof) for r in merkle.prove_rows(one).collect()] == [(sha("1:1--"),) * 3 + ([],)]
    assert merkle.prove_rows(one.limit(0)).collect() == []


# ---------------------------------------------------------------- token files

@pytest.fixture(scope="module")
def settings():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_token_files_hold_what_the_tokenizer_gives(spark, settings, tmp_path):
    odd = ["", None, " ", "two  spaces", " leading", "trailing ", "a\n b \n\nc", "it's o'clock 'S", "é à b  c", "日本 語 ", "<|endoftext|> x", "1 2 3 ...!? a",
           "x\x1c y", "same text", "same text", "a" * 30_000, "word " * 30_000]
    docs = spark.createDataFrame([(7 - 3 * i if i else None, t) for i, t in enumerate(odd)], "doc_id long, text string").withColumn("part", F.lit("clash"))
    token_files.write_token_files(docs.repartition(3), f"file://{tmp_path}/tokens", settings, end=2)
    found = {r.doc_id: r for r in token_files.read_token_files(spark, f"file://{tmp_path}/tokens").collect()}

    tokenizer = Tokenizer.from_str(settings)
    tokenizer.encode_special_tokens = True
    start = 0
    for i in [0, *range(len(odd) - 1, 0, -1)]:  # the row without an id comes first
        row, ids = found[7 - 3 * i if i else None], tokenizer.encode(odd[i] or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.start == start
        start += len(ids)


def test_no_documents_give_no_tokens(spark, settings, tmp_path):
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "none"), settings, end=2)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).collect() == []
