"""Text counts against plain Python, and learned rules on labelled documents."""

import os
import random
import re
from collections import Counter

from sales_signals.llm import quality_rules


def counted_directly(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {k for i, w in enumerate(windows) if often[w] > 1 for k in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_plain_python(spark):
    rng = random.Random(6)
    texts = [None, "", " \n\x0b ", "one", "a b c d e f g h", "same " * 7, "same " * 9, "x😀 é\x1cy", "l\n\nl\n l\nl", "# * $ %&|<>", "w " * 4000]
    for _ in range(150):
        run = [f"r{rng.randrange(9)}" for _ in range(rng.randrange(14))]
        texts.append(rng.choice([" ", "\n"]).join(run + [f"{rng.randrange(99)}" for _ in range(rng.randrange(9))] + run * rng.randrange(3)))
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "a", None), (3, "one", "x")], "doc_id long, text string, n_words string").repartition(3)
    got = quality_rules.judge(frame).collect()
    assert len(got) == len(texts) + 2
    for r in got:
        n = counted_directly("a" if r.doc_id is None else texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == n
        assert r.base_failed == (n[0] < 20 or 100 * n[4] > 30 * n[0]) and not (r.base_failed and r.kept)
    assert quality_rules.judge(frame.limit(0)).count() == 0


def test_rules_tell_good_from_bad(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    quality = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    judged = [r for r in quality_rules.judge(spark.read.parquet(f"{folder}/documents.parquet")).collect() if r.doc_id in quality and not r.base_failed]
    good = [r.kept for r in judged if quality[r.doc_id] == 1]
    bad = [r.kept for r in judged if quality[r.doc_id] == 0]
    assert sum(good) >= 0.98 * len(good) and sum(bad) <= 0.1 * len(bad)
