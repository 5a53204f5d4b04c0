"""Conversations: posts that answer, repeat or quote each other, in any number of steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_signals.operators.graph import connected_components
from sales_signals.operators.social import line_matches, numeric_key
from sales_signals.plans.checkpoints import stored


def post_threads(posts: DataFrame, links: DataFrame) -> DataFrame:
    """``post_id`` and ``thread`` of every post, named after the thread's smallest id.

    Deleted posts still hold a thread together and can name it.  Links
    without a target are ignored; a post without links is a thread of its own.
    """
    ends = links.where("target_id is not null").select(numeric_key("post_id").alias("post"), numeric_key("target_id").alias("target"))
    tied = connected_components(ends, "post", "target").select(F.col("node.id").alias("post_id"), "component")
    return posts.select("post_id").distinct().join(tied, "post_id", "left").select("post_id", F.coalesce("component", numeric_key("post_id")).alias("thread"))


def thread_mention_counts(posts: DataFrame, links: DataFrame, lines: DataFrame) -> DataFrame:
    """Per thread and product line named in it: posts naming the line, and all posts of the thread."""
    threads = stored(post_threads(posts, links).select("post_id", F.col("thread.id").alias("thread_id")))
    sizes = threads.groupBy("thread_id").agg(F.count("*").alias("posts"))
    named = line_matches(posts, lines).join(threads, "post_id").groupBy("thread_id", "LINHA").agg(F.count("*").alias("mentions"))
    return named.join(sizes, "thread_id").select("thread_id", "LINHA", "mentions", "posts")
