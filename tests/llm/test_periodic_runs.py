"""Periodic runs against a direct search, and the passages left after collapsing them."""

import random
import re

import numpy as np

from sales_signals.llm import common_prefix, periodic_runs


def runs_directly(words):
    """All runs, by looking at every stretch of every period."""
    found, n = {}, len(words)
    for period in range(1, n // 3 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(24, 3 * period):
                found.setdefault((start, end - start), period)
            start = end - period + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def made_up_texts():
    rng = random.Random(3)
    texts = [None, "", " \n\t", "one", "same " * 23, "same " * 24, "a b " * 3000, "\x0b" + "x y z \n" * 9, ("a " * 30 + "b ") * 4]
    for _ in range(150):
        words = [rng.choice("abc") for _ in range(rng.randrange(200))]
        for _ in range(rng.randrange(4)):
            at, width = rng.randrange(len(words) + 1), rng.randrange(1, 30)
            words[at:at] = (words[at : at + width] * 12)[: rng.randrange(200)]
        texts.append(" ".join(words))
    return texts


def test_equals_direct_search(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "GRID_PLACES", 500)
    texts = made_up_texts()
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(5, texts[5], "x"), (None, texts[6], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Repeats string").coalesce(2)
    got = periodic_runs.collapse_runs(docs)
    assert got.columns == ["doc_id", "text", "Repeats", "repeats_"]
    got = got.collect()
    assert len(got) == len(rows)
    total = 0
    for row in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        expected = runs_directly(words)
        assert [(r.start, r.period, r.length) for r in row.repeats_.runs] == expected
        gone = {i for start, period, length in expected for i in range(start + period, start + length)}
        assert row.repeats_.n_words == len(words)
        assert row.repeats_.text == " ".join(w for i, w in enumerate(words) if i not in gone)
        total += len(expected)
    assert total > 100


def test_empty_table(spark):
    assert periodic_runs.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_common_prefixes():
    rng = np.random.default_rng(1)
    for size in (1, 5, 40, 900):
        words = np.append(np.tile(rng.integers(1, 3, size), 3), 9).astype(np.uint32)
        i, j = rng.integers(0, len(words), (2, 500))
        i, j = i[i != j], j[i != j]
        direct = [next(k for k in range(len(words)) if words[a + k] != words[b + k]) for a, b in zip(i, j)]
        assert common_prefix.CommonPrefixes(words).lengths(i, j).tolist() == direct
