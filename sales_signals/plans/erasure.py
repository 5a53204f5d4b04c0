"""Erase accounts from the stored social data when a person asks for it.

An account's posts are all ids that any stored post, or any post in a stored
search response, gives it as author.  Profiles, posts and links lose their
rows; the bodies of search responses lose the posts and profiles in them.
Tables without anything to erase keep their files.

The versions that held the erased rows are deleted if this warehouse object
wrote them.  Those of earlier runs stay, since others may have put them there;
:class:`OlderVersionsLeft` then names their folders.
"""

from __future__ import annotations

import json
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from sales_signals.operators.responses import parsed_bodies, response_posts
from sales_signals.plans.checkpoints import stored
from sales_signals.plans.flow import CURATED_FINAL
from sales_signals.plans.upsert import PROFILES
from sales_signals.sources.warehouse import Warehouse

SOCIAL_TABLES = {name: f"RAW.{name.upper()}" for name in ("social_users", "social_posts", "post_links", "search_responses")}


class OlderVersionsLeft(RuntimeError):
    """The tables are clean, but folders of earlier runs still hold erased rows."""


def body_without(body: str, posts: set[str], accounts: set[str]) -> str:
    """A search response without these posts and profiles; its ``meta`` describes the posts left."""
    response = json.loads(body, strict=False)
    if not isinstance(response, dict):
        return body
    data, includes, meta = (response.get(k) for k in ("data", "includes", "meta"))
    if isinstance(data, list):
        left = [p for p in data if not isinstance(p, dict) or str(p.get("id")) not in posts and str(p.get("author_id")) not in accounts]
        if len(left) < len(data) and isinstance(meta, dict):
            ends = {"newest_id": left[0].get("id"), "oldest_id": left[-1].get("id")} if left else {}
            response["meta"] = {k: ends.get(k, v) for k, v in meta.items() if left or k not in ("newest_id", "oldest_id")} | {"result_count": len(left)}
        response["data"] = left
    if isinstance(includes, dict) and isinstance(includes.get("users"), list):
        includes["users"] = [u for u in includes["users"] if not isinstance(u, dict) or str(u.get("id")) not in accounts]
    text = json.dumps(response, ensure_ascii=False, separators=(",", ":"))
    try:
        text.encode()
    except UnicodeEncodeError:  # half an emoji, which only an escape can hold
        text = json.dumps(response, separators=(",", ":"))
    return text


def _marked(table: DataFrame, key: str, ids: DataFrame, mark: str) -> DataFrame:
    """``table`` with a column that tells whether ``key`` is among the distinct ``ids``."""
    found = ids.select(F.col(ids.columns[0]).alias("found_id"), F.lit(True).alias(mark))
    return table.join(found, F.col(key) == F.col("found_id"), "left").drop("found_id").withColumn(mark, F.coalesce(mark, F.lit(False)))


def _responses_without(responses: DataFrame, posts: DataFrame, accounts: list[str]) -> DataFrame:
    """The responses with ``new_body`` where something is to be erased, else null."""

    @F.pandas_udf("string")
    def rewritten(bodies: pd.Series, gone: pd.Series) -> pd.Series:
        known = set(accounts)
        return pd.Series([None if b is None else body_without(b, set() if g is None else set(g), known) for b, g in zip(bodies, gone)], dtype=object)

    # Equal bodies hold equal posts, so a body stored many times is looked up once.
    bodies = responses.select("body").distinct().withColumns({"response_id": F.sha2("body", 256), "fetched_at": F.lit(None)})
    held = response_posts(bodies).select("response_id", "post_id").join(posts, "post_id", "left_semi")
    gone = held.groupBy("response_id").agg(F.collect_set("post_id").alias("gone"))
    named = parsed_bodies(bodies).where("parsed").where(
        F.exists("j.includes.users", lambda u: u["id"].isin(accounts)) | F.exists("j.data", lambda p: p["author_id"].isin(accounts))
    ).select("response_id")
    touched = named.join(gone, "response_id", "full").select(F.col("response_id").alias("digest"), "gone")
    new = bodies.join(touched, F.col("response_id") == F.col("digest")).select("digest", rewritten("body", "gone").alias("new_body"))
    return responses.join(new, F.sha2("body", 256) == F.col("digest"), "left").drop("digest")


def _figures(marked: DataFrame, erased: Column, changed: Column) -> tuple[int, int, int]:
    """Rows of a table before the erasure, removed and changed."""
    return tuple(marked.agg(F.count(F.lit(1)), F.count_if(erased), F.count_if(~erased & changed)).first())


def _erased_values(marked: DataFrame, erased: Column, value: Column) -> tuple[DataFrame, tuple[int, int, int]]:
    """The distinct values that the erased rows hold, and the table's figures, from one pass over it."""
    counted = Observation()
    rows = marked.select(value.alias("value"), erased.alias("erased")).observe(counted, F.count(F.lit(1)).alias("before"), F.count_if("erased").alias("removed"))
    values = stored(rows.where("erased").select("value")).distinct()
    return values, (counted.get["before"], counted.get["removed"], 0)


def _store(wh: Warehouse, name: str, marked: DataFrame, erased: Column, figures: tuple[int, int, int],
           partition_by: list[str] | None = None) -> None:
    """Store a table without its erased rows, if its figures tell that there is anything to do."""
    if figures[1] or figures[2]:
        wh.write(marked.where(~erased).select(wh.read(name).columns), name, partition_by=partition_by)


def erase_accounts(wh: Warehouse, accounts: list[str]) -> DataFrame:
    """Erase the accounts; ``table_name``, ``rows_before``, ``removed`` and ``changed`` rows of each social table.

    Null ids match no account.  Repeated rows count each time.  Mentions in
    ``CURATED.FINAL`` go if both their handle and their text are an account's.
    """
    users, posts, links, responses = (wh.read(name) for name in SOCIAL_TABLES.values())
    mine = lambda column: F.coalesce(F.col(column).isin(accounts), F.lit(False))
    written = posts.select("post_id", "author_id").union(response_posts(responses).select("post_id", "author_id"))
    ids = stored(written.where(mine("author_id") & F.col("post_id").isNotNull()).select("post_id").distinct())
    no, figures = F.lit(False), {}
    authored, by_account = _marked(posts, "post_id", ids, "gone"), F.col("gone") | mine("author_id")
    texts, figures["social_posts"] = _erased_values(authored, by_account, F.when(F.col("gone"), F.col("text")))
    handles, figures["social_users"] = _erased_values(users, mine("user_id"), F.col("username"))

    if wh.exists(CURATED_FINAL):
        final = _marked(_marked(wh.read(CURATED_FINAL), "NOME", handles, "by"), "TEXTO", texts, "wrote")
        both = F.col("by") & F.col("wrote")
        _store(wh, CURATED_FINAL, final, both, _figures(final, both, no))
    if wh.exists(PROFILES):
        profiles = wh.read(PROFILES)
        _store(wh, PROFILES, profiles, mine("user_id"), _figures(profiles, mine("user_id"), no), ["bucket"])
    linked = _marked(_marked(links, "post_id", ids, "from_erased"), "target_id", ids, "to_erased")
    either = F.col("from_erased") | F.col("to_erased")
    figures["post_links"] = _figures(linked, either, no)
    _store(wh, SOCIAL_TABLES["post_links"], linked, either, figures["post_links"])
    altered = F.coalesce(F.col("new_body") != F.col("body"), F.lit(False))
    rest = [c for c in responses.columns if c != "body"]
    rewritten = stored(_responses_without(responses, ids, accounts).select(*rest, F.coalesce("new_body", "body").alias("body"), altered.alias("altered")))
    figures["search_responses"] = _figures(rewritten, no, F.col("altered"))
    _store(wh, SOCIAL_TABLES["search_responses"], rewritten, no, figures["search_responses"])
    _store(wh, SOCIAL_TABLES["social_posts"], authored, by_account, figures["social_posts"])
    _store(wh, SOCIAL_TABLES["social_users"], users, mine("user_id"), figures["social_users"])

    names = [name for name in (*SOCIAL_TABLES.values(), CURATED_FINAL, PROFILES) if wh.exists(name)]
    left = reduce(list.__add__, [wh.drop_older_versions(name) for name in names])
    if left:
        raise OlderVersionsLeft(f"delete these folders to complete the erasure: {left}")
    rows = [(name, *figures[name]) for name in SOCIAL_TABLES]
    return wh.spark.createDataFrame(rows, "table_name string, rows_before long, removed long, changed long")
