"""Column profiles against pandas, and the tagger against human labels."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sales_signals import runs
from sales_signals.operators import catalogue, tagger
from sales_signals.sources import tables
from sales_signals.sources.warehouse import Warehouse
from tests.brute import words


def hashable(value):
    return tuple(map(hashable, value)) if isinstance(value, (list, tuple)) else bytes(value) if isinstance(value, bytearray) else value


def test_profiles_of_all_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = {(r.table_name, r.column_name): r for r in runs.profile_tables(spark, folder).collect()}
    for name in tables.INPUT_TABLES:
        rows = tables.read_table(spark, folder, name).collect()
        for i, column in enumerate(rows[0].__fields__):
            values = [hashable(r[column]) for r in rows]
            row = got.pop((name, column))
            assert (row.position, row.rows, row.nulls, row.distinct_values) == (i + 1, len(rows), values.count(None), len(set(values) - {None})), (name, column)
    assert not got


def test_profile_of_odd_values(spark):
    rows = [(1, "a", b"a", ["x", None], {"k": 1, "l": 2}), (1, "A", b"a" * 64, ["x", "null"], {"l": 2, "k": 1}), (None, "", b"", [], {}), (2, None, None, None, None), (2, "a ", b"a" * 65, ["x", None], None)]
    frame = spark.createDataFrame(rows, "`a.b` long, text string, bytes binary, list array<string>, map map<string, int>")
    count = lambda df: [(r.rows, r.nulls, r.distinct_values) for r in catalogue.profile_table("t", df).collect()]
    assert count(frame) == [(5, 1, 2), (5, 1, 4), (5, 1, 4), (5, 1, 3), (5, 2, 2)]
    assert count(frame.limit(0)) == [(0, 0, 0)] * 5


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_tags_against_labels(spark, data_dir, tmp_path, scale):
    folder = os.path.join(data_dir, scale)
    got = {r.post_id: r for r in runs.post_line_tagger_labels(spark, folder, str(tmp_path / "wh")).collect()}
    names = [words(r.LINHA) for r in tables.line_names(spark, folder).collect()]
    for post in tables.read_table(spark, folder, "labelled_posts").collect():
        votes = Counter(label for label in post.labels or [] if label is not None)
        label = next((v for v, n in votes.items() if 2 * n > votes.total()), None)
        if post.text is None or label is None or any(name <= words(post.text) for name in names):
            assert post.post_id not in got
            continue
        row = got.pop(post.post_id)
        assert (row.label, row.readers, row.correct) == (label, votes.total(), row.tag == label)
    assert not got
    shares = {r.label: r for r in Warehouse(spark, str(tmp_path / "wh")).read("CURATED.TAGGER_SHARES").collect()}
    assert shares[None].share > 0.8 and shares[None].posts == sum(r.posts for label, r in shares.items() if label is not None)


def test_labels_teach_nothing(spark):
    lines = spark.createDataFrame([("SOL",), ("MAR",)], "LINHA string")
    posts = [(1, "sol quente", None), (2, "mar azul", ["SOL"]), (3, "quente", ["MAR", None, "MAR", "SOL"]), (4, "azul", ["SOL"]), (5, "outro", ["SOL"]), (6, "azul", ["SOL", "MAR"]), (7, None, ["SOL"]), (8, "x", []), (9, "sol frio", None)]
    frame = spark.createDataFrame(posts, "post_id long, text string, labels array<string>")
    got = tagger.tags_against_labels(frame, lines)
    assert sorted((r.post_id, r.label, r.readers, r.tag, r.correct) for r in got.collect()) == [(3, "MAR", 3, "SOL", False), (4, "SOL", 1, "MAR", False), (5, "SOL", 1, "SOL", True)]
    assert [r.tag for r in tagger.tags_against_labels(frame.where("post_id = 5"), lines).collect()] == ["MAR"]
    assert tagger.tags_against_labels(frame.where(F.lit(False)), lines).collect() == []
