"""Repeated passages against a direct search over all windows."""

import hashlib
import random
import re

from sales_signals.llm import substring_dedup


def removed_directly(docs, window):
    """Kept words of each document, by looking up every window in one dictionary."""
    first, split = {}, {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in docs}
    for i in sorted(split):
        for s in range(len(split[i]) - window + 1):
            first.setdefault(tuple(split[i][s : s + window]), (i, s))
    kept = {}
    for i, words in split.items():
        gone = set()
        for s in range(len(words) - window + 1):
            if first[tuple(words[s : s + window])] != (i, s):
                gone.update(range(s, s + window))
        kept[i] = [w for k, w in enumerate(words) if k not in gone]
    return split, kept


def made_up_documents():
    rng = random.Random(5)
    word = lambda: rng.choice(["a", "b", "é", "the", "\x1c", "x y"]) + str(rng.randrange(40))
    passage = [word() for _ in range(30)]
    docs = [(1, None), (2, ""), (3, " \n\t"), (4, "short text"), (5, " ".join(passage[:20])), (6, "same " * 60), (7, "\n" + "\t ".join(passage) + " ")]
    for i in range(8, 60):
        text = [word() for _ in range(rng.randrange(60))]
        at = rng.randrange(len(text) + 1)
        docs.append((i, "  ".join(text[:at] + passage[rng.randrange(8) :] + text[at:])))
    docs += [(60, docs[20][1]), (61, docs[20][1]), (62, "same " * 5000), (-3, docs[30][1])]
    rng.shuffle(docs)
    return docs


def test_equals_direct_search(spark, monkeypatch):
    docs = made_up_documents()
    for common_share in (0.005, 1.1):
        monkeypatch.setattr(substring_dedup, "COMMON_SHARE", common_share)
        frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
        got = {r.doc_id: r.cut for r in substring_dedup.without_repeats(frame, window=20).collect()}
        split, kept = removed_directly(docs, 20)
        for i, _ in docs:
            assert (got[i].n_words, got[i].n_removed) == (len(split[i]), len(split[i]) - len(kept[i]))
            assert got[i].kept_sha256 == hashlib.sha256(" ".join(kept[i]).encode()).hexdigest()
            assert re.findall(r"[^\x20\x09-\x0D]+", got[i].text or "") == kept[i]


def test_large_buckets_are_dealt_out(spark):
    frame = spark.createDataFrame(made_up_documents(), "doc_id long, text string").repartition(5)
    found = []
    for most in (substring_dedup.BUCKET_WINDOWS, 40, 0):
        rows = substring_dedup.repeated_runs(frame, 20, most).collect()
        found.append({(r.doc_id, run.start + i) for r in rows for run in r.runs for i in range(run.length)})
    assert found[0] and found[0] == found[1] == found[2]


def test_odd_rows_and_clashing_columns(spark):
    text = " ".join(str(i) for i in range(25))
    rows = [(1, text, "r", 7), (1, text, "r", 7), (None, text, None, None), (2, text, None, 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, runs string, CUT int")
    got = substring_dedup.without_repeats(frame)
    assert got.columns == ["doc_id", "text", "runs", "CUT", "cut_"]
    assert sorted((r.doc_id or 0, r.cut_.n_removed) for r in got.collect()) == [(0, 0), (1, 0), (1, 0), (2, 25)]
    assert substring_dedup.without_repeats(frame.limit(0)).count() == 0
