"""Approximate answers with bounded memory per task.

* distinct authors: HyperLogLog++ (``approx_count_distinct``) per group;
* quantity percentiles: Greenwald-Khanna summaries (``percentile_approx``);
* heavy-hitter hashtags: each task counts its posts' tags and keeps lowering
  the counts, so that rare tags are forgotten (lossy counting); the tasks'
  counts are added up.  The total error stays under a fixed share of the
  number of posts, and no estimate ever exceeds the true count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_signals.functions.timecols import utc_month
from sales_signals.operators.mentions import company_feed, post_words
from sales_signals.operators.social import folded_hashtags, line_matches

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Percentile sketch accuracy: rank error at most 1/accuracy of the rows.
PERCENTILE_ACCURACY = 10_000
# Heavy hitters: report tags in at least SUPPORT of posts, none below
# SUPPORT - ERROR; estimates are at most ERROR x posts too low.
HEAVY_SUPPORT = 0.01
HEAVY_ERROR = 0.001


def approx_distinct_authors_by_line(posts: DataFrame, lines: DataFrame) -> DataFrame:
    return (
        line_matches(posts, lines)
        .groupBy("LINHA", utc_month(F.col("created_at")).alias("month"))
        .agg(F.approx_count_distinct("author_id", DISTINCT_RSD).cast("bigint").alias("authors"))
    )


def approx_quantity_percentiles_by_line(sales: DataFrame) -> DataFrame:
    q = F.percentile_approx("QTD_VENDA", [0.5, 0.9], PERCENTILE_ACCURACY)
    return sales.groupBy("LINHA").agg(F.count(F.lit(1)).cast("bigint").alias("rows"), q.alias("q")).select(
        "LINHA", "rows", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90")
    )


def heavy_tags(batches: Iterator[pd.Series], error: float) -> Iterator[tuple[pd.Series, int]]:
    """Counts of the frequent tags of a task's posts, given as lists of distinct tags, and how many posts there were.

    After each batch all counts fall by ``error`` times its posts, and tags
    without a count are forgotten.  So no count is more than ``error`` times
    all posts too low, none is too high, and the tags remembered are bounded
    by the tags of a post and the logarithm of the posts.
    """
    counts, posts, taken = pd.Series(dtype="int64"), 0, 0
    for tags in batches:
        counts = counts.add(tags.explode().dropna().value_counts(), fill_value=0).astype("int64")
        posts += len(tags)
        due = math.floor(error * posts) - taken
        taken += due
        counts = counts[counts > due] - due
    yield counts, posts


def _summaries(error: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for counts, posts in heavy_tags((batch["tags"] for batch in batches), error):
            yield pd.DataFrame({"tag": [*counts.index, None], "count": [*counts, 0], "posts": [0] * len(counts) + [posts]})

    return run


def approx_top_hashtags(posts: DataFrame, support: float = HEAVY_SUPPORT, error: float = HEAVY_ERROR,
                        keyword: str | None = None, lang: str | None = None) -> DataFrame:
    """Tags used in at least ``support`` of the company posts (and none in
    fewer than ``support - error``), with an estimate of their post count.
    """
    kw = {} if keyword is None else {"keyword": keyword}
    if lang is not None:
        kw["lang"] = lang
    candidates = post_words(company_feed(posts, **kw), **kw).select(
        F.array_distinct(folded_hashtags(F.col("text"))).alias("tags")
    )
    summaries = candidates.mapInPandas(_summaries(error), "tag string, count long, posts long")
    totals = summaries.groupBy("tag").agg(F.sum("count").alias("est"), F.sum("posts").alias("posts"))
    n_posts = totals.where(F.col("tag").isNull()).select(F.col("posts").alias("n"))
    tags = totals.where(F.col("tag").isNotNull())
    # n_posts is a single row, so broadcasting it is bounded.
    return tags.join(F.broadcast(n_posts)).where(
        F.col("est") >= (support - error) * F.col("n")
    ).select("tag", F.col("est").cast("bigint").alias("posts"))
