"""Deleted lines against all runs compared directly, and small texts worked out by hand."""

import random

from sales_signals.llm import line_dedup


def cleaned(spark, rows):
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    return {r.doc_id: r for r in line_dedup.without_repeats(frame).collect()}


def test_later_run_goes_and_surroundings_stay(spark):
    run = "one\ntwo\n\nthree\nfour\nfive"
    got = cleaned(spark, [(1, f"start\n{run}\nend"), (2, f"other\n{run}\nlast"), (3, f"{run}\n{run}"), (4, None), (5, ""), (6, "two"), (7, "one\nalone")])
    assert got[1].n_removed == 0 and got[1].text == f"start\n{run}\nend"
    assert (got[2].text, got[2].n_removed) == ("other\n\nlast", 5)
    assert (got[3].text, got[3].n_removed) == ("\n", 10)
    assert [got[i].text for i in (4, 5, 6, 7)] == [None, "", "two", "one\nalone"]


def test_guarantees_on_random_documents(spark):
    rng = random.Random(2)
    runs = [[f"r{k} {i}" for i in range(rng.randrange(4, 12))] for k in range(6)]
    docs = {}
    for i in range(120):
        lines = [f"own {i} {k}" for k in range(rng.randrange(6))]
        at = rng.randrange(len(lines) + 1)
        docs[i] = lines[:at] + (rng.choice(runs) if i % 3 else []) + lines[at:] + ["shared last line"]
    got = cleaned(spark, [(i, "\n".join(x)) for i, x in docs.items()])
    seen = set()
    for i, lines in docs.items():
        left = got[i].text.split("\n")
        for line in lines:
            if line.startswith("r"):
                assert (line in left) == (line not in seen)
            elif line.startswith("own"):
                assert line in left
        assert set(left) | seen >= set(lines)
        seen.update(lines)


def test_equals_all_runs(spark):
    # Made-up lines of 1 to 60 words; documents repeat parts of one another, so that runs start first in different places.
    rng = random.Random(4)
    pool = [" ".join(f"w{k}" for _ in range(rng.choice([1, 3, 20, 30, 60]))) for k in range(40)]
    docs = []
    for _ in range(150):
        at, other = rng.randrange(36), rng.randrange(36)
        docs.append(pool[at : at + rng.randrange(1, 9)] + pool[other : other + rng.randrange(4)])
    got, seen = cleaned(spark, [(i, "\n".join(x)) for i, x in enumerate(docs)]), set()
    for i, lines in enumerate(docs):
        gone = set()
        for end in range(1, len(lines) + 1):
            for start in range(end):
                run = tuple(lines[start:end])
                if len(run) >= 4 or len(" ".join(run).split()) >= 50:
                    if run in seen:
                        gone.update(range(start, end))
                    seen.add(run)
        assert got[i].text == "\n".join(x for k, x in enumerate(lines) if k not in gone)
        assert got[i].n_removed == len(gone)


def test_odd_rows_and_clashing_columns(spark):
    text = "a\nb\nc\nd\ne"
    frame = spark.createDataFrame([(1, text, "x"), (1, text, "x"), (None, text, None), (2, text, "y")], "doc_id long, text string, RUNS string")
    got = line_dedup.without_repeats(frame)
    assert got.columns == ["doc_id", "text", "RUNS", "n_removed"]
    assert sorted((r.doc_id or 0, r.n_removed) for r in got.collect()) == [(0, 0), (1, 0), (1, 0), (2, 5)]
    assert line_dedup.without_repeats(frame.limit(0)).count() == 0
