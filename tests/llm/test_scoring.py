"""Language, quality, model scores and token ids against held-out rows, brute force and round trips."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seismiq.llm import byte_bpe, byte_cnn, context_tree, language, queries, word_counts

ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "a" * 50_000), (5, "The same words."), (5, "The same words."), (None, "no id é漢𝄞"), (6, "123 !!")]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame([(i, t, "mine", 1) for i, t in ODD], "doc_id long, text string, LANG_PRED string, score int")


def test_most_held_out_documents_get_their_language(spark, tables):
    found = queries.language_id(spark, tables).filter("held_out")
    right = found.join(queries.table(spark, tables, "documents").select("doc_id", "lang"), "doc_id").filter("lang = lang_pred").count()
    assert right >= 0.98 * found.count() > 0


def test_phrases_are_the_longest_that_the_sample_holds():
    rng = random.Random(1)
    sample = "".join(rng.choice("abc ") for _ in range(300))
    parser = language.CrossParser(language.symbols(pa.array([sample]))[0])
    known = bytes(language.symbols(pa.array([sample]))[0])
    texts = ["".join(rng.choice("abcd ") for _ in range(rng.randint(0, 200))) for _ in range(50)]
    codes, starts = language.symbols(pa.array(texts))
    for k, count in enumerate(parser.phrases(codes, starts)):
        text, n, at = bytes(codes[starts[k]:starts[k + 1]]), 0, 0
        while at < len(text):
            end = at + 1
            while end < len(text) and text[at:end + 1] in known:
                end += 1
            n, at = n + 1, end
        assert count == n


def test_odd_rows_have_a_language(spark, odd_docs):
    parsers = language.fit_languages(spark.createDataFrame([("the thing and that", "en"), ("der und die das", "de"), (None, "fr"), ("x", None)], "text string, lang string"))
    assert set(parsers) == {"en", "de"}
    rows = language.identify_language(odd_docs, parsers).collect()
    assert len(rows) == len(ODD) and all((r.lang_pred == "und") == (r.text is None or not any(map(str.isalpha, r.text))) for r in rows)
    assert {r.lang_pred for r in language.identify_language(odd_docs, {}).collect()} == {"und"}


def test_quality_is_learned(spark, tables, odd_docs):
    found = queries.quality_scores(spark, tables).filter("held_out").join(queries.table(spark, tables, "labels"), "doc_id").collect()
    assert sum(r.predicted == r.quality for r in found) >= 0.93 * len(found) > 0
    assert all(0 <= r.score <= 1 for r in byte_cnn.score_quality(odd_docs, byte_cnn.ByteNetwork()).collect())
    assert byte_cnn.fit_quality(odd_docs, odd_docs.selectExpr("doc_id", "1 AS quality")) is None


def test_copies_do_not_change_the_quality_network(spark):
    docs = spark.createDataFrame([(i, f"{'good prose' if i % 2 else 'BUY NOW !!!'} {i}") for i in range(40)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS quality")
    copies = spark.range(100, 300).selectExpr("id AS doc_id", "'good prose 1' AS text")
    once = byte_cnn.fit_quality(docs, labels, rows_per_label=10)
    more = byte_cnn.fit_quality(docs.union(copies), labels.union(copies.selectExpr("doc_id", "1L")), rows_per_label=10)
    assert all((once.weights[k] == more.weights[k]).all() for k in once.weights)
    good, bad = once.probability(pa.array(["good prose 77", "BUY NOW !!! 77"]))
    assert good > 0.5 > bad


def tree_values(spark, text, asked):
    """log10 of the probability of each asked gram's last byte, learned from text."""
    found, n = context_tree.count_grams(pa.table({"text": [text, None, ""], "training": [True] * 3}))
    counts = dict.fromkeys(asked, 0) | dict(zip(found.tolist(), n.tolist()))
    values = {r.gram: r.value for r in context_tree.gram_values(spark.createDataFrame(list(counts.items()), "gram long, n long")).collect()}
    assert values.keys() == counts.keys()
    return np.array([values[g] for g in asked])


def test_context_tree_is_a_probability(spark):
    of_next = tree_values(spark, "abracadabra " * 20, [int.from_bytes(b"abra" + bytes([b]), "big") for b in range(256)])
    assert math.isclose(sum(10.0 ** of_next), 1, rel_tol=1e-4) and of_next.argmax() in (ord("c"), ord(" "))
    docs = spark.createDataFrame([(0, "abracadabra " * 20), (1, "abracadabra"), (2, "xqzjwvkpyfu"), (3, None), (4, "")], "doc_id long, text string")
    score = [r.score for r in word_counts.score_words(docs, F.col("doc_id") == 0, ["doc_id"]).orderBy("doc_id").collect()]
    assert score[1] > score[2] and score[3] == score[4] == 0


def test_every_context_keeps_its_own_counts(spark):
    """Against brute force, with contexts that training lacks in part or whole."""
    rng = random.Random(3)
    text = "".join(rng.choice("abcd ") for _ in range(400)) + "wxyz!" * 20
    data = b"\0" * 4 + text.encode()
    # The last context lies a prime near 2 ** 21 from a common one, where tables of that size would mix them up.
    far = (int.from_bytes(b"wxyz", "big") + 2_097_143).to_bytes(4, "big")
    asked = [int.from_bytes(x, "big") for x in (*(data[i:i + 5] for i in range(0, 450, 30)), b"\1\2\3\4a", b"\1\2\3ab", b"\1\2abc", b"\1abcd", far + b"!")]

    estimate = lambda a, b: math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)
    follow = [{} for _ in range(5)]
    for d in range(5):
        for i in range(4, len(data)):
            follow[d].setdefault(data[i - d:i], []).append(data[i])

    longer = [{} for _ in range(4)]
    for d in range(4):
        for context in follow[d + 1]:
            longer[d].setdefault(context[1:], []).append(context)

    def counts(context, j, node):
        bits = [b >> 7 - j & 1 for b in follow[len(context)].get(context, ()) if 1 << j | b >> 8 - j == node]
        return len(bits) - sum(bits), sum(bits)

    def both(context, j, node):
        own = estimate(*counts(context, j, node))
        if len(context) == 4:
            return own
        return np.logaddexp(own, sum(both(c, j, node) for c in longer[len(context)].get(context, ()))) - math.log(2)

    def value(gram):
        data, total = gram.to_bytes(5, "big"), 0
        for j in range(8):
            node, one = 1 << j | data[4] >> 8 - j, None
            for d in range(4, -1, -1):
                context = data[4 - d:4]
                zeros, ones = counts(context, j, node)
                if zeros + ones:
                    own = (ones + 0.5) / (zeros + ones + 1)
                    stay = 1 if one is None else 1 / (1 + math.exp(min(700, sum(both(c, j, node) for c in longer[d].get(context, ())) - estimate(zeros, ones))))
                    one = own if one is None else stay * own + (1 - stay) * one
            one = 0.5 if one is None else one
            total += math.log10(one if data[4] >> 7 - j & 1 else 1 - one)
        return total

    assert np.allclose(tree_values(spark, text, asked), [value(g) for g in asked], atol=1e-4)


def test_word_scores_match_brute_force(spark, odd_tables):
    rows = queries.table(spark, odd_tables, "documents").select("doc_id", "text").collect()
    split = lambda t: [*(t or "").encode().lower().split(), b""]
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    counts = Counter(w for i, t in rows if not held(i) for w in split(t))
    n, v = sum(counts.values()), len(counts)
    want = Counter((i, len(split(t)), sum(counts[w] > 0 for w in split(t)), n, round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in split(t)), 5)) for i, t in rows)
    assert want == Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 5)) for r in queries.model_scores(spark, odd_tables).collect())


def test_token_ids_are_those_of_the_library(spark, odd_docs):
    import tiktoken

    vocabulary = byte_bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks={t: i for i, t in enumerate(vocabulary) if t}, special_tokens={})
    rng = random.Random(1)
    texts = ["aba" * 2000, "<|endoftext|> don't've", "漢字" * 300, " " * 999 + "x", *("".join(rng.choice("aab th\n") for _ in range(200)) for _ in range(300))]
    ids, starts = byte_bpe.BytePairEncoder(vocabulary).encode(texts)
    assert all(ids[a:b].tolist() == library.encode_ordinary(t) for t, a, b in zip(texts, starts, starts[1:]))
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(odd_docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(ODD) and all(bytes(r.decoded) == (r.text or "").encode() for r in rows)
    at_once = byte_bpe.encode_texts(odd_docs, vocabulary, decode=True).collect()
    assert [(r.ids, r.decoded) for r in at_once] == [(r.ids, r.decoded) for r in rows]
