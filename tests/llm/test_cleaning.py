"""Duplicates, benchmark items, secrets, rules, shards and pages against brute force on small rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from seismiq.llm import decontaminate, line_rules, queries, secrets, sharding, simhash, site_tree


def test_no_link_between_fingerprints_is_lost(spark):
    rng = random.Random(4)
    values = [rng.getrandbits(64) for _ in range(300)]
    for _ in range(900):  # chains of near fingerprints, and a crowd around one
        base = rng.choice(values + values[:1] * 300)
        for bit in rng.sample(range(64), rng.randint(1, 5)):
            base ^= 1 << bit
        values.append(base)
    values = np.unique(np.array(values, np.uint64))
    distinct = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    links = [(r.src, r.dst) for r in simhash.fingerprint_links(distinct, 4).collect()]
    near = [(int(a), int(b)) for i, a in enumerate(values.view(np.int64)) for b in values.view(np.int64)[i + 1:][np.bitwise_count(values[i + 1:] ^ values[i]) <= 4]]

    def groups(edges):
        of = {int(v): int(v) for v in values.view(np.int64)}
        def top(x):
            while of[x] != x:
                x = of[x]
            return x
        for a, b in edges:
            of[top(a)] = top(b)
        return Counter(frozenset(k for k in of if top(k) == t) for t in {top(k) for k in of})

    assert groups(links) == groups(near)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(200))
    docs = spark.createDataFrame([(3, text), (1, text), (None, text), (2, "other text"), (2, "other text"), (4, None), (5, "")], "doc_id long, text string")
    assert sorted(r.doc_id for r in simhash.one_of_each(docs).collect()) == [1, 2, 4]


def test_edit_distance_and_changed_items(spark):
    def plain(item, passage):
        row = list(range(len(item) + 1))
        best = row[-1]
        for c in passage:
            new = [0]
            for i, x in enumerate(item, 1):
                new.append(min(row[i - 1] + (x != c), row[i] + 1, new[-1] + 1))
            row, best = new, min(best, new[-1])
        return best

    rng = random.Random(2)
    for _ in range(500):
        item, passage = ("".join(rng.choice("abc") for _ in range(rng.randint(1, 15))) for _ in range(2))
        assert decontaminate.least_edits(item, passage) == plain(item, passage)
    item = " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(20))
    changed = "X" + item[:50] + item[52:100].upper() + "zz" + item[100:]
    docs = spark.createDataFrame([(1, "before " + changed + " after"), (2, item[:70]), (3, None), (4, "")], "doc_id long, text string")
    items = spark.createDataFrame([(9, item), (None, item), (8, None), (7, "the")], "item_id long, text string")
    assert [(r.doc_id, [f.item_id for f in r.found]) for r in decontaminate.find_items(docs, items).orderBy("doc_id").collect()] == [(1, [9]), (2, []), (3, []), (4, [])]
    assert all(r.found == [] for r in decontaminate.find_items(docs, items.limit(0)).collect())


def test_secrets_by_pattern_and_by_model(spark, tables):
    # Keys made up for this test.
    rows = [(1, 'é𝄞 secret=token: abcdefgh1 token="abcdefgh123" x', ["assign"]), (2, "AKIA" + "Q7" * 8 + " AKIASHORT " + "0123456789abcdef" * 3, ["access", "hex"]),
            (3, "pass Zk9vQ2xT7uPq4LmN8sWd1YbR3 here", ["random"]), (4, "card 4929348385146306 get_user_name_from_table_v2x", []), (5, None, []), (6, "", [])]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    ratios = secrets.fit_markov(*secrets.labelled_strings(queries.table(spark, tables, "documents")))
    found = {r.doc_id: r for r in secrets.redact(secrets.find_secrets(docs, ratios)).collect()}
    for doc_id, text, kinds in rows:
        assert [secrets.KINDS[s.kind] for s in found[doc_id].spans] == kinds
        assert all(text[s.start:s.end] == s.value for s in found[doc_id].spans)
        assert (found[doc_id].text == text) == (not kinds)


def test_random_keys_of_any_make_are_found(spark, tables):
    # Keys made up for this test.
    rng = random.Random(5)
    letters, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", "0123456789"
    key = lambda alphabet, n: "".join(rng.choice(alphabet) for _ in range(n))
    keys = [k for _ in range(20) for k in (key(letters, 24), key(letters, 40), key(letters + digits, 16), key(letters, 70) + key(digits + letters, 20))]
    plain = ["internationalization", "get_user_name_from_table", "----------------------", "4929348385146306", "characteristically"]
    docs = spark.createDataFrame([(i, f"the {k} here") for i, k in enumerate(keys + plain)], "doc_id long, text string")
    ratios = secrets.fit_markov(*secrets.labelled_strings(queries.table(spark, tables, "documents")))
    found = {r.doc_id: [s.value for s in r.spans] for r in secrets.find_secrets(docs, ratios).collect()}
    assert [found[i] for i in range(len(docs.collect()))] == [[k] for k in keys] + [[]] * len(plain)


def test_rules_match_brute_force(spark, odd_tables):
    def counts(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if x.split()]
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = len({k for i, w in enumerate(windows) if often[w] > 1 for k in (i, i + 1, i + 2)})
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), repeated

    docs = queries.table(spark, odd_tables, "documents").select("doc_id", "text").collect()
    assert Counter((d.doc_id, *counts(d.text)) for d in docs) == Counter(tuple(r)[:6] for r in queries.quality_rules(spark, odd_tables).collect())


def test_lines_of_many_documents_go(spark):
    rng = random.Random(8)
    own = lambda i: "\n".join(" ".join("".join(rng.choice("abcdefgh") for _ in range(7)) for _ in range(40)) for _ in range(2))
    docs = spark.createDataFrame([(i, "s", own(i) + "\nAll rights reserved") for i in range(9)] + [(i, "s", "All rights reserved " * 20) for i in (9, 10, 11, 12)] + [(13, None, own(13))],
                                 "doc_id long, source string, text string")
    ruled = line_rules.apply_rules(docs, most_docs=3)
    assert {r.doc_id for r in ruled.filter("kept").collect()} == {*range(9), 13}
    assert "reserved" not in line_rules.remove_lines(ruled).filter("doc_id = 0").first().text


def test_a_text_counts_once_for_its_lines(spark):
    words = lambda k: " ".join(f"{chr(97 + i % 26)}{chr(97 + i // 26)}{k}x" for i in range(60))
    copies = [(i, "s", words("copied")) for i in range(9)]
    numbered = [(20, "s", words("own") + "".join(f"\nPage {10 ** i}" for i in range(9)))]
    ruled = line_rules.apply_rules(spark.createDataFrame(copies + numbered, "doc_id long, source string, text string"), most_docs=3).collect()
    assert len(ruled) == 10 and all(r.kept and r.frequent == [] for r in ruled)


def test_a_document_of_one_frequent_line_alone_is_rejected(spark):
    numbered = "\n".join("All rights reserved by the owner of this fine site since the year of " + "1" * n for n in range(1, 7))
    own = lambda i: " ".join(f"{chr(97 + i)}{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(60))
    rows = [(i, "s", own(i) + "\nAll rights reserved by the owner of this fine site since the year of 7") for i in range(9)] + [(9, "s", numbered)]
    ruled = line_rules.apply_rules(spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("n_words", F.lit("clash")))
    last = ruled.filter("doc_id = 9").first()
    assert len(last.frequent) == 1 and not last.kept
    removed = line_rules.frequent_lines(spark.createDataFrame(rows + rows[-1:], "doc_id long, source string, text string"), 5, 0.01)
    assert removed.filter("doc_id = 9").first().removed == len(numbered) - 5


def test_lines_are_frequent_by_their_share_of_the_host(spark):
    rows = [(i, "small", f"text {chr(97 + i)}\nAll rights reserved") for i in range(20)]
    rows += [(100 + i, "large", f"text {chr(97 + i % 26)}{chr(97 + i // 26)}" + "\nSee also" * (i < 6)) for i in range(676)]
    ruled = line_rules.apply_rules(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    assert {r.doc_id for r in ruled.filter("size(frequent) > 0").collect()} == set(range(20))


@pytest.mark.parametrize("hot", [0, 4000])
def test_shards_are_near_equal_and_slots_gapless(spark, hot):
    rng = random.Random(6)
    rows = [(i, "x" * rng.randint(0, 400) + str(i)) for i in range(3000)] + [(10_000 + i, "copy " * 20) for i in range(hot)] + [(None, None), (1, "x"), (1, "x")]
    placed = sharding.shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string"), 24).collect()
    assert len(placed) == len(rows)
    size = Counter()
    for r in placed:
        size[r.shard] += r.size
    assert max(size.values()) - min(size.values()) <= 2 * max(r.size for r in placed)
    assert all(sorted(r.slot for r in placed if r.shard == s) == list(range(sum(r.shard == s for r in placed))) for s in range(24))


def test_copies_stay_together_beside_a_hot_text(spark):
    rows = [(i, f"text {i % 300}") for i in range(3000)] + [(10_000 + i, "hot") for i in range(6000)]
    placed = sharding.shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), 24).collect()
    shards = {}
    for r in placed:
        shards.setdefault(r.text_crc32, set()).add(r.shard)
    # Shards have 23 bounds between them, and each cuts one group at most.
    assert sum(len(s) - 1 for s in shards.values()) <= 23 and sum(len(s) > 1 for s in shards.values()) <= 12


@pytest.mark.parametrize("html, text", [
    ("<html><head><title>t</title><style>p {}</style><body><p>one<p>two", "one\ntwo"),
    ("<head><title>t</title><p>one</p>", "one"),
    ("<p>one <script>x</script>two <button>press</button>three</p><p>four</p>", "one two three\nfour"),
    ("<head><script>if (a < b) '<p>'</script></head><script>x</script><div>one<style>y</style></div>", "one"),
])
def test_open_heads_and_scripts_leave_the_text_whole(html, text):
    assert site_tree.main_text(html, set()) == text


def test_pages_keep_their_article(spark):
    page = ("<header><h1>Site</h1></header><nav>menu</nav><main><article><h1>T &eacute;&nbsp;a</h1><p>one <b>two</b>\n three<p>four<ul><li>a<li>b</ul>"
            "<aside>no</aside><section class='comments'><p>hi</p></section><form><input>z</form></article></main><footer>f</footer><script>'</p>'</script>")
    assert site_tree.main_text(page, set()) == "T é a\none two three\nfour\na\nb"
    menu = "<div class='x1'>same words on all pages</div>"
    pages = spark.createDataFrame([(i, "http://h.example.org/", f"<body>{menu}<div class='x2'>text {i}</div></body>") for i in range(40)] + [(99, None, None), (98, "u", "")],
                                  "page_id long, url string, html string")
    found = {r.page_id: r.text for r in site_tree.extract_main_text(pages).collect()}
    assert found == {**{i: f"text {i}" for i in range(40)}, 99: "", 98: ""}


def test_pipeline_runs_on_odd_tables(spark, odd_tables):
    rows = corpus_pipeline.run(spark, odd_tables)
    assert rows.filter("not intact").count() == 0 and rows.groupBy("doc_id").count().filter(F.col("count") > 1).count() == 0
    assert 0.5 * queries.table(spark, odd_tables, "documents").count() < rows.count()


def test_empty_tables_give_empty_results(spark, tables, tmp_path):
    for name in ("documents", "labels", "pages", "benchmark"):
        queries.table(spark, tables, name).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (queries.language_id, queries.training_shards, queries.page_texts, queries.quality_scores, queries.secret_spans, queries.quality_rules,
                queries.model_scores, queries.token_ids, queries.near_duplicate_documents, queries.benchmark_hits, corpus_pipeline.run):
        assert job(spark, str(tmp_path)).count() == 0
