"""Near-duplicate classes against all pairs compared directly."""

import random
from collections import Counter

import numpy as np

from sales_signals.llm import near_dedup


def shingle_counts(text):
    words = (text or "").split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def classes_directly(docs):
    label = {i: i for i, _ in docs}
    bags = {i: shingle_counts(t) for i, t in docs}
    for a in bags:
        for b in bags:
            total = sum((bags[a] | bags[b]).values())
            if a < b and total and sum((bags[a] & bags[b]).values()) >= 0.8 * total:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {k: new if v == old else v for k, v in label.items()}
    return label


def changed(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


def test_equals_all_pairs(spark):
    rng = random.Random(3)
    docs = [(1, None), (2, ""), (3, " \n "), (4, "two words"), (5, "two words"), (6, "two  words\n"), (7, "same " * 50), (8, "same " * 45), (9, "same " * 20)]
    for family in range(12):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.choice([12, 60, 200]))]
        for _ in range(rng.choice([1, 2, 12])):
            docs.append((100 + len(docs), " ".join(changed(rng, base, rng.randrange(1 + len(base) // 40)))))
        # Each text here differs a little more from the first, so that the chain links texts that are far apart.
        for _ in range(4 if family % 4 == 0 else 0):
            base = changed(rng, base, max(1, len(base) // 60))
            docs.append((100 + len(docs), " ".join(base)))
    rng.shuffle(docs)
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(frame).collect()}
    assert got == classes_directly(docs)
    kept = {r.doc_id for r in near_dedup.one_of_each(frame).collect()}
    assert kept == set(got.values())


def test_pairs_on_a_common_template(spark):
    # Made-up forms: all share most of their words, and every second one has a partner that shares more.
    rng = random.Random(8)
    template = [f"t{i}" for i in range(170)]
    own = lambda k, n: [f"own{k} {i}" for i in range(n)]
    docs = []
    for k in range(150):
        both = own(f"pair{k}", 8)
        docs += [(2 * k, " ".join(template + both + own(2 * k, 10))), (2 * k + 1, " ".join(template + both + own(2 * k + 1, 10)))]
    rng.shuffle(docs)
    direct = classes_directly(docs)
    assert len(set(direct.values())) == 150
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    assert {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(frame).collect()} == direct


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    items = rng.integers(1, 2**62, 60).astype(np.uint64)
    left, right = rng.integers(1, 40, 60), rng.integers(1, 40, 60)
    exact = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    row = np.repeat([0, 1], 60)
    slots = near_dedup.bag_signatures(row, np.tile(items, 2), np.concatenate([left, right]), 2, 20_000)
    assert np.isfinite(slots).all()
    assert abs((slots[0] == slots[1]).mean() - exact) < 4 * (exact * (1 - exact) / 20_000) ** 0.5


def test_odd_rows_and_clashing_columns(spark):
    text = "a b c d e f g h"
    rows = [(1, text, "x", 1), (1, text, "x", 1), (None, text, None, None), (2, text, "y", 2)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, dropped string, class_id int")
    got = near_dedup.one_of_each(frame)
    assert got.columns == frame.columns
    assert sorted((r.doc_id or 0) for r in got.collect()) == [0, 1]
    assert near_dedup.one_of_each(frame.limit(0)).count() == 0
