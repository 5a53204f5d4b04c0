"""Influence of authors against the exact solution of the random reader's walk."""

import datetime
import os

import numpy as np
import pytest

from sales_signals import runs
from sales_signals.operators.influence import author_influence, author_links
from sales_signals.sources import tables
from tests.brute import read


def exact(authors, links, follow=0.85):
    """Influence of each author, from ``(reader, heeded)`` pairs, by solving for the walk's resting state."""
    at = {a: i for i, a in enumerate(authors)}
    steps = np.zeros((len(at), len(at)))
    for reader, heeded in links:
        steps[at[reader], at[heeded]] += 1
    out = steps.sum(axis=1, keepdims=True)
    walk = np.where(out > 0, follow * steps / np.maximum(out, 1) + (1 - follow) / len(at), 1 / len(at))
    system = np.vstack([walk.T - np.eye(len(at)), np.ones(len(at))])
    return dict(zip(authors, np.linalg.lstsq(system, np.append(np.zeros(len(at)), 1), rcond=None)[0]))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_the_exact_solution(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    posts = read(path, "social_posts").sort_values("observed_at").drop_duplicates("post_id", keep="last")
    author = {p: a for p, a in zip(posts.post_id, posts.author_id) if isinstance(a, str)}
    ends = read(path, "post_links").drop_duplicates()
    links = [(author[p], author[t]) for p, t in zip(ends.post_id, ends.target_id) if p in author and t in author and author[p] != author[t]]
    expected = exact(sorted(set(author.values())), links)
    got = runs.author_influence(spark, path).collect()
    assert {r.author_id for r in got} == set(expected) and len(got) == len(expected)
    assert all(abs(r.influence / expected[r.author_id] - 1) < 0.01 for r in got)
    assert abs(sum(r.influence for r in got) - 1) < 1e-9
    heeded = [h for _, h in links]
    assert {r.author_id: r.links_in for r in got} == {a: heeded.count(a) for a in expected}


def test_without_links_or_posts(spark):
    seen = datetime.datetime(2019, 12, 1)
    posts = spark.createDataFrame(
        [(str(i), f"a{i % 2}", None, "pt", seen, None, seen) for i in range(4)],
        "post_id string, author_id string, text string, lang string, created_at timestamp, edit_history_ids array<string>, observed_at timestamp",
    )
    links = spark.createDataFrame([("0", "replied_to", "2"), ("0", "quoted", None), ("0", "quoted", "99")], "post_id string, kind string, target_id string")
    assert sorted(map(tuple, author_influence(posts, links).collect())) == [("a0", 0, 0.5), ("a1", 0, 0.5)]
    assert author_influence(posts.limit(0), links).count() == 0


def test_no_posts_pass_through_the_driver(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    between = author_links(tables.social_posts(spark, folder).select("post_id", "author_id"), tables.read_table(spark, folder, "post_links"))
    assert "Broadcast" not in between._jdf.queryExecution().executedPlan().toString()
