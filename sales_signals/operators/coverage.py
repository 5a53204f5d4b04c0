"""Check stored searches against the post feed: did each return the newest matching posts?

Searches are matched to posts through one word each, the one that fewest posts
hold, so a search meets only posts that may match.  Matches are then numbered
in order of time, by search and day, and a response's newest matches are those
with the last numbers before it was fetched.  No response is paired with more
posts than it should hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sales_signals.functions.text import folded_words
from sales_signals.functions.timecols import utc_date
from sales_signals.operators.feed import dedupe_posts
from sales_signals.operators.mentions import RECENT_LIMIT, decimal_id
from sales_signals.operators.responses import parsed_bodies
from sales_signals.plans.checkpoints import stored

LANGUAGE_PART = "lang:"


def parsed_searches(responses: DataFrame) -> DataFrame:
    """Each distinct ``query_text`` with the words and the languages it demands."""
    parts = F.split(F.col("query_text"), r"\s+")
    is_language = lambda part: part.startswith(LANGUAGE_PART)
    others = F.array_join(F.filter(parts, lambda part: ~is_language(part)), " ")
    languages = F.transform(F.filter(parts, is_language), lambda part: F.substr(part, F.lit(len(LANGUAGE_PART) + 1)))
    return responses.select("query_text").distinct().select("query_text", folded_words(others).alias("terms"), languages.alias("languages"))


def search_matches(searches: DataFrame, posts: DataFrame) -> DataFrame:
    """Pairs of a search's ``query_text`` and a matching post's ``post_id`` and ``created_at``."""
    searches = stored(searches)
    latest = dedupe_posts(posts).where("text is not null")
    # The empty word stands for searches that demand no word.
    worded = stored(latest.select("post_id", "created_at", "lang", F.concat(folded_words(F.col("text")), F.array(F.lit(""))).alias("words")))
    terms = searches.select("query_text", F.explode(F.concat("terms", F.array(F.lit("")))).alias("word"))
    held = worded.select(F.explode("words").alias("word")).join(terms.select("word").distinct(), "word", "left_semi").groupBy("word").count()
    rarest = terms.join(held, "word", "left").groupBy("query_text").agg(F.min_by("word", F.struct(F.coalesce("count", F.lit(0)), "word")).alias("word"))
    # Spark knows the size of a stored table: unless there are very many searches, they go to the posts and no post is moved.
    sought = stored(searches.join(rarest, "query_text"))
    candidates = worded.select("*", F.explode("words").alias("word")).join(sought, "word")
    fits = F.forall("terms", lambda term: F.array_contains("words", term)) & F.forall("languages", lambda language: F.col("lang").eqNullSafe(language))
    return candidates.where(fits).select("query_text", "post_id", "created_at")


def newest_matches(responses: DataFrame, matches: DataFrame, limit: int = RECENT_LIMIT) -> DataFrame:
    """``response_id`` and ``post_id``: the ``limit`` newest matches created no later than each response was fetched."""
    posts = matches.select("query_text", F.col("created_at").alias("at"), F.lit(None).cast("long").alias("response_id"), "post_id")
    events = posts.unionByName(responses.select("query_text", F.col("fetched_at").alias("at"), "response_id", F.lit(None).cast("string").alias("post_id")))
    events = events.withColumn("day", utc_date(F.col("at")))
    before = Window.partitionBy("query_text").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("query_text", "day").agg(F.count("post_id").alias("posts")).select("query_text", "day", F.coalesce(F.sum("posts").over(before), F.lit(0)).alias("earlier"))
    # At the same moment posts come before responses, and posts by their number.
    in_day = Window.partitionBy("query_text", "day").orderBy("at", F.col("post_id").isNull(), decimal_id("post_id")).rowsBetween(Window.unboundedPreceding, 0)
    placed = stored(events.withColumn("in_day", F.count("post_id").over(in_day)).join(days, ["query_text", "day"]).select("query_text", "response_id", "post_id", (F.col("earlier") + F.col("in_day")).alias("place")))
    wanted = placed.where("response_id is not null and place > 0").select("query_text", "response_id", F.explode(F.sequence(F.greatest(F.col("place") - limit + 1, F.lit(1)), "place")).alias("place"))
    return wanted.join(placed.where("post_id is not null").select("query_text", "place", "post_id"), ["query_text", "place"]).select("response_id", "post_id")


def search_coverage_audit(responses: DataFrame, posts: DataFrame, limit: int = RECENT_LIMIT) -> DataFrame:
    """For each response, how many posts it should hold, how many it holds, and how many are missing or extra."""
    matches = stored(search_matches(parsed_searches(responses), posts))
    expected = newest_matches(responses, matches, limit).groupBy("response_id").agg(F.collect_set("post_id").alias("expected"))
    ids = F.array_distinct(F.filter(F.transform("j.data", lambda post: post["id"]), lambda i: i.isNotNull()))
    none = F.array().cast("array<string>")
    returned = parsed_bodies(responses).select("response_id", F.coalesce(F.when(F.col("parsed"), ids), none).alias("returned"))
    both = returned.join(expected, "response_id", "left").withColumn("expected", F.coalesce("expected", none))
    size = lambda column, name: F.size(column).cast("long").alias(name)
    return both.select(
        "response_id", size("expected", "expected"), size("returned", "returned"),
        size(F.array_except("expected", "returned"), "missing"), size(F.array_except("returned", "expected"), "extra"),
    )
