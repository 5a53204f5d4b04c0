"""Authors whom others heed: answered, repeated and quoted, most of all by heeded authors.

Influence is the long-run share of steps that a random reader spends at an
author.  From an author with outgoing links the reader mostly follows one of
them, and else jumps to any author; from an author without any it always jumps.

Every author starts with a worth of one, and in each round hands on the part
that readers follow, in equal parts by link.  What arrives in all rounds
together is in proportion to the influence, since jumps reach everybody alike.
Once no author receives more than ``tolerance`` in a round, all that is still
to come is at most that share of each author's own worth, so the error has a
proven bound for the least known author too.

Tables of posts and authors are joined by sorting: copies of them for every
executor would pass through the driver in each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_signals.operators.feed import dedupe_posts
from sales_signals.plans.checkpoints import stored


def author_links(authored: DataFrame, links: DataFrame) -> DataFrame:
    """``reader``, ``heeded`` and the number of links between them; nobody heeds themselves.

    ``authored`` holds ``post_id`` and ``author_id``.  Links to unknown posts
    don't count, repeated ones count once.
    """
    reader = authored.select("post_id", F.col("author_id").alias("reader"))
    heeded = authored.select(F.col("post_id").alias("target_id"), F.col("author_id").alias("heeded"))
    ends = links.select("post_id", "kind", "target_id").distinct().join(reader.hint("merge"), "post_id").join(heeded.hint("merge"), "target_id")
    return ends.where("reader <> heeded").groupBy("reader", "heeded").agg(F.count("*").alias("links"))


def author_influence(posts: DataFrame, links: DataFrame, follow: float = 0.85, tolerance: float = 0.008) -> DataFrame:
    """``author_id``, ``links_in`` and ``influence`` of every author of a post; influences sum to one."""
    authored = stored(dedupe_posts(posts).where("author_id is not null").select("post_id", "author_id"))
    authors = authored.select("author_id").distinct()
    between = stored(author_links(authored, links))
    out = between.groupBy("reader").agg(F.sum("links").alias("out"))
    steps = stored(between.join(out.hint("merge"), "reader").select("reader", "heeded", (F.lit(follow) * F.col("links") / F.col("out")).alias("share")))

    arrived = authors.select("author_id", F.lit(1.0).alias("worth"))
    rounds = [arrived]
    while True:
        arrived = stored(
            steps.join(arrived.hint("merge"), F.col("reader") == F.col("author_id"))
            .groupBy("heeded").agg(F.sum(F.col("share") * F.col("worth")).alias("worth")).withColumnRenamed("heeded", "author_id")
        )
        rounds.append(arrived)
        most = arrived.agg(F.max("worth")).first()[0]
        if most is None or most <= tolerance:
            break
        if len(rounds) == 8:  # adding up now and then keeps the list of tables short
            rounds = [stored(_added_up(rounds))]
    worth = _added_up(rounds)
    whole = worth.agg(F.sum("worth").alias("whole"))
    links_in = between.groupBy(F.col("heeded").alias("author_id")).agg(F.sum("links").alias("links_in"))
    return worth.join(links_in.hint("merge"), "author_id", "left").join(F.broadcast(whole)).select(
        "author_id", F.coalesce("links_in", F.lit(0)).cast("long").alias("links_in"), (F.col("worth") / F.col("whole")).alias("influence")
    )


def _added_up(rounds: list[DataFrame]) -> DataFrame:
    every = rounds[0]
    for more in rounds[1:]:
        every = every.unionByName(more)
    return every.groupBy("author_id").agg(F.sum("worth").alias("worth"))
