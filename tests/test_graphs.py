"""Connected-component queries against union-find on the same rows."""

import random
import os

import pytest

from sales_signals.operators import graph, social
from sales_signals.plans.checkpoints import stored
from sales_signals.sources import tables
from tests import brute


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_handle_identity_groups(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    got = {r.user_id: (r.group_id, r.group_size)
           for r in social.handle_identity_groups(tables.social_users(spark, path)).collect()}
    assert got == brute.handle_groups(brute.read(path, "social_users"))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_resolve_post_edits(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    got = {r.post_id: (r.latest_id, r.versions)
           for r in social.resolve_post_edits(tables.social_posts(spark, path)).collect()}
    assert got == brute.edit_chains(brute.read(path, "social_posts"))


def test_chain_of_made_up_edits(spark):
    # Made-up edit chain 1 -> 2 -> 3 split over rows, plus a lone post 9.
    rows = [("2", ["1", "2"], "2020-01-01 10:00:00"), ("3", ["2", "3"], "2020-01-01 11:00:00"),
            ("1", ["1"], "2020-01-01 09:00:00"), ("9", ["9"], "2020-01-01 08:00:00")]
    posts = spark.createDataFrame(rows, "post_id string, edit_history_ids array<string>, created_at string") \
        .selectExpr("post_id", "edit_history_ids", "CAST(created_at AS TIMESTAMP) AS created_at")
    got = {r.post_id: (r.latest_id, r.versions) for r in social.resolve_post_edits(posts).collect()}
    assert got == {"1": ("3", 3), "2": ("3", 3), "3": ("3", 3), "9": ("9", 1)}


def test_long_chain_and_ties(spark):
    from sales_signals.operators.graph import connected_components

    # One chain of 1,000 nodes in shuffled order, one ring, one node linked to itself, and null ends.
    order = list(range(1000))
    random.Random(1).shuffle(order)
    links = list(zip(order, order[1:])) + [(2000, 2001), (2001, 2002), (2002, 2000), (3000, 3000), (None, 5), (6, None), (2000, 2001)]
    frame = spark.createDataFrame(links, "p long, q long")
    got = {r.node: r.component for r in connected_components(frame, "p", "q").collect()}
    assert got == {**dict.fromkeys(range(1000), 0), 2000: 2000, 2001: 2000, 2002: 2000, 3000: 3000}
    assert connected_components(frame.limit(0), "p", "q").count() == 0


def test_rounds_handle_numbers_only(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(graph, "stored", lambda df: kept.append(df.dtypes) or stored(df))
    links = spark.createDataFrame([("b", "a"), ("c", "b"), ("e", "d"), ("f", "f"), ("g", None)], "left string, right string")
    found = graph.connected_components(links, "left", "right")
    assert sorted(map(tuple, found.collect())) == [("a", "a"), ("b", "a"), ("c", "a"), ("d", "d"), ("e", "d"), ("f", "f")]
    assert len(kept) > 3 and all(kind == "bigint" for table in kept[2:] for _, kind in table)
