"""Benchmark items of any length are found, against brute force; short ones only as lines of their own."""

from __future__ import annotations

import random

from seismiq.llm import decontaminate


def test_items_of_any_length_match_brute_force(spark):
    # Made-up texts of few letters, so that short items occur in sentences by chance.
    rng = random.Random(11)
    words = lambda n: " ".join("".join(rng.choice("abc") for _ in range(rng.randint(1, 4))) for _ in range(n))
    items = [(i, words(rng.choice([1, 2, 3, 25]))) for i in range(40)] + [(40, ""), (41, None), (None, "a b")]
    held = [text for _, text in items if text]
    docs = [(i, "\n".join(rng.choice([words(6), rng.choice(held), "  " + rng.choice(held).upper() + "\t", words(2) + " " + rng.choice(held)]) for _ in range(8))) for i in range(60)]
    docs += [(60, None), (61, ""), (62, "\n\n"), (62, "\n\n"), (63, (words(5) + "\n") * 30_000 + held[0])]

    def expected(text):
        lines, whole = {decontaminate.normalise(x) for x in (text or "").split("\n")}, decontaminate.normalise(text)
        return [i for i, item in items if i is not None and item
                and (item in lines if len(item) < 40 else decontaminate.least_edits(item, whole) <= int(len(item) * 0.05))]

    found = decontaminate.find_items(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int"),
                                     spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, [f.item_id for f in r.found]) for r in found.collect()) == sorted((i, expected(text)) for i, text in docs)
