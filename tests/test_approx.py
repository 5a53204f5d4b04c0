"""Approximate queries checked against exact answers and their stated bounds."""

import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sales_signals.operators import approx, conform, social
from sales_signals.sources import tables


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_distinct_authors_within_bounds(spark, folder):
    posts, lines = tables.social_posts(spark, folder), tables.line_names(spark, folder)
    est = {(r.LINHA, r.month): r.authors for r in approx.approx_distinct_authors_by_line(posts, lines).collect()}
    from sales_signals.functions.timecols import utc_month

    exact = {
        (r.LINHA, r.month): r.n
        for r in social.line_matches(posts, lines)
        .groupBy("LINHA", utc_month(F.col("created_at")).alias("month"))
        .agg(F.count_distinct("author_id").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= (1 if n < 20 else 0.05 * n)


def test_percentiles_within_rank_bounds(spark, folder):
    sales = conform.conform_sales(tables.sheet_rows(spark, folder), tables.workbook_files(spark, folder))
    got = {r.LINHA: r for r in approx.approx_quantity_percentiles_by_line(sales).collect()}
    values = {}
    for r in sales.select("LINHA", "QTD_VENDA").collect():
        values.setdefault(r.LINHA, []).append(r.QTD_VENDA)
    for line, qs in values.items():
        qs.sort()
        n = len(qs)
        assert got[line].rows == n
        for p, v in ((0.5, got[line].p50), (0.9, got[line].p90)):
            lo = sum(1 for q in qs if q < v)
            hi = sum(1 for q in qs if q <= v)
            # Some rank held by v lies within 1% of n of the exact rank.
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_heavy_hitters_bounds(spark, folder):
    posts = tables.social_posts(spark, folder)
    exact = {r.tag: r.posts for r in social.hashtag_counts(posts).collect()}
    from sales_signals.operators.mentions import post_words
    from sales_signals.operators.feed import dedupe_posts

    total = post_words(dedupe_posts(posts)).count()
    got = {r.tag: r.posts for r in approx.approx_top_hashtags(posts).collect()}
    for tag, c in exact.items():
        if c >= 0.01 * total:
            assert tag in got
        if c < 0.009 * total:
            assert tag not in got
    for tag, est in got.items():
        assert exact[tag] - 0.001 * total <= est <= exact[tag]


def test_heavy_tags_forget_rare_ones():
    rng = random.Random(4)
    batches = [pd.Series([[f"rare{rng.randrange(10**9)}", "often"] + ["half"] * (i % 2) for i in range(500)]) for _ in range(40)]
    (counts, posts), = approx.heavy_tags(iter(batches), error=0.01)
    assert posts == 20_000 and len(counts) <= 500 + 2
    assert 20_000 - 200 <= counts["often"] <= 20_000 and 10_000 - 200 <= counts["half"] <= 10_000
    assert [(len(c), n) for c, n in approx.heavy_tags(iter([]), error=0.01)] == [(0, 0)]
