"""Accounts, handles, edit chains and mention statistics of the post feed.

Everything aggregates per key with partial (map-side) aggregation; the two
graph questions (accounts sharing a handle, versions of one edited post)
run as iterative connected components over DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sales_signals.functions.text import fold
from sales_signals.functions.timecols import utc_date, utc_month, whole_seconds_between
from sales_signals.operators.conform import CONFORM_SALES_SQL
from sales_signals.operators.feed import (
    DEDUPE_POSTS_SQL,
    LATEST_USER_PROFILES_SQL,
    dedupe_posts,
    latest_user_profiles,
)
from sales_signals.operators.graph import bipartite_components
from sales_signals.operators.mentions import (
    COMPANY_KEYWORD,
    LANGUAGE,
    matches_sql,
    decimal_id,
    company_feed,
    match_lines,
    post_words,
    search_terms,
)
from sales_signals.operators.ranking import MONTH, YEAR

LATE_AFTER_S = 86_400
TOP_AUTHORS = 10
HASHTAG = r"#([\p{L}\p{M}\p{N}]+)"


def numeric_key(col: str) -> F.Column:
    """An id as (decimal value, text): orders ids as numbers, keeps the text."""
    return F.struct(decimal_id(col).alias("num"), F.col(col).alias("id"))


# -- accounts and handles ------------------------------------------------

def user_handle_history(users: DataFrame) -> DataFrame:
    """Each (account, handle) pair with first and last sighting, numbered
    per account by first sighting."""
    pairs = users.where(F.col("username").isNotNull()).groupBy("user_id", "username").agg(
        F.min("observed_at").alias("first_seen"), F.max("observed_at").alias("last_seen")
    )
    w = Window.partitionBy("user_id").orderBy("first_seen", "username")
    return pairs.select(
        "user_id", "username", F.row_number().over(w).cast("int").alias("seq"), "first_seen", "last_seen"
    )


def handle_identity_groups(users: DataFrame) -> DataFrame:
    """Accounts linked through a shared handle (compared without case),
    transitively; group_id is the numerically smallest account id."""
    edges = users.where(F.col("username").isNotNull()).select(
        numeric_key("user_id").alias("node"), F.lower("username").alias("handle")
    )
    labels = bipartite_components(edges, "node", "handle")
    accounts = users.select(numeric_key("user_id").alias("node")).distinct()
    grouped = accounts.join(labels, "node", "left").select(
        F.col("node.id").alias("user_id"), F.coalesce("component", "node").alias("component")
    )
    sizes = grouped.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("group_size"))
    return grouped.join(sizes, "component").select(
        "user_id", F.col("component.id").alias("group_id"), "group_size"
    )


def resolve_post_edits(posts: DataFrame) -> DataFrame:
    """Every post id mapped to the newest version of its edit chain.

    Versions are linked through the rows whose history holds them; the
    newest version is the feed post of the chain with the greatest
    created_at, ties to the greatest id.
    """
    rows = posts.select(
        "post_id",
        F.array_union(F.coalesce("edit_history_ids", F.array()), F.array("post_id")).alias("h"),
    ).distinct()
    edges = rows.select(F.explode("h").alias("version"), F.col("post_id").alias("row")).select(
        numeric_key("version").alias("node"), "row"
    )
    labels = bipartite_components(edges, "node", "row")
    versions = labels.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("versions"))
    feed = posts.groupBy("post_id").agg(F.max("created_at").alias("created_at"))
    feed_labels = feed.join(labels, feed["post_id"] == F.col("node.id")).select(
        "post_id", "created_at", "component"
    )
    latest = feed_labels.groupBy("component").agg(
        F.max_by("post_id", F.struct("created_at", decimal_id("post_id"))).alias("latest_id")
    )
    return (
        feed_labels.join(latest, "component")
        .join(versions, "component")
        .select("post_id", "latest_id", "versions")
    )


def orphan_posts(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Posts whose author is null or never observed."""
    deduped = dedupe_posts(posts).select("post_id", "author_id")
    known = users.select(F.col("user_id").alias("author_id")).distinct()
    null_author = deduped.where(F.col("author_id").isNull()).withColumn("reason", F.lit("null_author"))
    unknown = (
        deduped.where(F.col("author_id").isNotNull())
        .join(known, "author_id", "left_anti")
        .withColumn("reason", F.lit("unknown_author"))
    )
    return null_author.unionByName(unknown).select("post_id", "author_id", "reason")


# -- feed statistics -----------------------------------------------------

def observation_lag(posts: DataFrame) -> DataFrame:
    """Per UTC creation day: posts, largest lag from creation to first
    observation, and posts first observed more than a day late."""
    per_post = posts.groupBy("post_id").agg(
        F.min("observed_at").alias("first_seen"),
        F.max_by("created_at", "observed_at").alias("created_at"),
    )
    lagged = per_post.select(
        utc_date(F.col("created_at")).alias("day"),
        whole_seconds_between(F.col("created_at"), F.col("first_seen")).alias("lag_s"),
    )
    return lagged.groupBy("day").agg(
        F.count(F.lit(1)).cast("bigint").alias("posts"),
        F.max("lag_s").cast("bigint").alias("max_lag_s"),
        F.count_if(F.col("lag_s") > LATE_AFTER_S).cast("bigint").alias("late_posts"),
    )


def language_mix_by_day(posts: DataFrame) -> DataFrame:
    """Posts per UTC day and stored lang value, with the share of the day."""
    counts = dedupe_posts(posts).groupBy(utc_date(F.col("created_at")).alias("day"), "lang").agg(
        F.count(F.lit(1)).cast("bigint").alias("posts")
    )
    day_total = F.sum("posts").over(Window.partitionBy("day"))
    return counts.select("day", "lang", "posts", (F.col("posts") / day_total).cast("double").alias("share"))


def folded_hashtags(text: F.Column) -> F.Column:
    """Folded tags of a text in order; only the tags are folded, not the whole text."""
    tags = F.array_join(F.regexp_extract_all(text, F.lit(HASHTAG), 1), " ")
    return F.array_remove(F.split(fold(tags), " "), "")


def company_hashtags(posts: DataFrame, keyword: str = COMPANY_KEYWORD, lang: str = LANGUAGE) -> DataFrame:
    """(post_id, tag) for every hashtag use in posts naming the keyword."""
    candidates = post_words(company_feed(posts, keyword, lang), keyword, lang)
    return candidates.select("post_id", F.explode(folded_hashtags(F.col("text"))).alias("tag"))


def hashtag_counts(posts: DataFrame) -> DataFrame:
    """Per folded tag: distinct posts using it and total uses."""
    per_post = company_hashtags(posts).groupBy("tag", "post_id").agg(F.count(F.lit(1)).alias("uses"))
    return per_post.groupBy("tag").agg(
        F.count(F.lit(1)).cast("bigint").alias("posts"), F.sum("uses").cast("bigint").alias("uses")
    )


# -- mentions per line ---------------------------------------------------

def line_matches(posts: DataFrame, lines: DataFrame) -> DataFrame:
    """Matching (line, post) pairs over the de-duplicated feed."""
    return match_lines(company_feed(posts), search_terms(lines))


def mention_counts_by_line_day(posts: DataFrame, lines: DataFrame) -> DataFrame:
    """Per line and UTC day: matching posts and distinct authors."""
    per_author = line_matches(posts, lines).groupBy(
        "LINHA", utc_date(F.col("created_at")).alias("day"), "author_id"
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_author.groupBy("LINHA", "day").agg(
        F.sum("n").cast("bigint").alias("posts"),
        F.count("author_id").cast("bigint").alias("authors"),
    )


def top_mention_authors(posts: DataFrame, lines: DataFrame, users: DataFrame,
                        limit: int = TOP_AUTHORS) -> DataFrame:
    """Per line, the ``limit`` authors with most matching posts and their
    current handle.  Only the kept authors' observations are aggregated."""
    per_author = (
        line_matches(posts, lines)
        .where(F.col("author_id").isNotNull())
        .groupBy("LINHA", "author_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("posts"))
    )
    w = Window.partitionBy("LINHA").orderBy(F.col("posts").desc(), decimal_id("author_id").asc(), "author_id")
    top = per_author.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= limit)
    kept_users = users.join(top.select(F.col("author_id").alias("user_id")).distinct(), "user_id", "left_semi")
    profiles = latest_user_profiles(kept_users).select(F.col("user_id").alias("author_id"), "username")
    return top.join(profiles, "author_id", "left").select("LINHA", "rank", "author_id", "username", "posts")


def mentions_vs_sales(sales: DataFrame, posts: DataFrame, lines: DataFrame,
                      year: str = YEAR, month: str = MONTH) -> DataFrame:
    """Per catalog line: the month's quantity and mentions, with
    competition ranks (ties share the smallest rank)."""
    ym = f"{year}-{month}"
    qty = (
        sales.where(F.date_format("DATA_VENDA", "yyyy-MM") == ym)
        .groupBy("LINHA")
        .agg(F.sum("QTD_VENDA").cast("bigint").alias("qty"))
    )
    mentioned = (
        line_matches(posts, lines)
        .where(utc_month(F.col("created_at")) == ym)
        .groupBy("LINHA")
        .agg(F.count(F.lit(1)).cast("bigint").alias("mentions"))
    )
    catalog = lines.select("LINHA").distinct()
    table = catalog.join(qty, "LINHA", "left").join(mentioned, "LINHA", "left").select(
        "LINHA",
        F.coalesce("qty", F.lit(0)).cast("bigint").alias("qty"),
        F.coalesce("mentions", F.lit(0)).cast("bigint").alias("mentions"),
    )
    # One row per catalog line (a fixed, small table), so a global window is cheap.
    return table.select(
        "LINHA",
        "qty",
        "mentions",
        F.rank().over(Window.orderBy(F.col("qty").desc())).cast("int").alias("sales_rank"),
        F.rank().over(Window.orderBy(F.col("mentions").desc())).cast("int").alias("mention_rank"),
    )


_LINES_SQL = "SELECT LINHA FROM line_names"
_UTC_DAY = "CAST(created_at AT TIME ZONE 'UTC' AS DATE)"

# Reference SQL (DuckDB): handle history per account.
USER_HANDLE_HISTORY_SQL = """
SELECT user_id, username,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY min(observed_at), username) AS INTEGER) AS seq,
       min(observed_at) AS first_seen, max(observed_at) AS last_seen
FROM social_users WHERE username IS NOT NULL
GROUP BY user_id, username
"""

# Reference SQL (DuckDB): posts with a null or never-observed author.
ORPHAN_POSTS_SQL = f"""
SELECT post_id, author_id,
       CASE WHEN author_id IS NULL THEN 'null_author' ELSE 'unknown_author' END AS reason
FROM ({DEDUPE_POSTS_SQL}) p
WHERE author_id IS NULL OR author_id NOT IN (SELECT user_id FROM social_users)
"""

# Reference SQL (DuckDB): observation lag per UTC creation day.
OBSERVATION_LAG_SQL = f"""
WITH per_post AS (
    SELECT post_id, min(observed_at) AS first_seen, arg_max(created_at, observed_at) AS created_at
    FROM social_posts GROUP BY post_id
), lagged AS (
    SELECT {_UTC_DAY} AS day,
           CAST(trunc((epoch_us(first_seen) - epoch_us(created_at)) / 1000000.0) AS BIGINT) AS lag_s
    FROM per_post
)
SELECT day, count(*) AS posts, max(lag_s) AS max_lag_s, count(*) FILTER (WHERE lag_s > {LATE_AFTER_S}) AS late_posts
FROM lagged GROUP BY day
"""

# Reference SQL (DuckDB): posts per UTC day and language with the day's share.
LANGUAGE_MIX_BY_DAY_SQL = f"""
WITH c AS (SELECT {_UTC_DAY} AS day, lang, count(*) AS posts FROM ({DEDUPE_POSTS_SQL}) p GROUP BY ALL)
SELECT day, lang, posts, CAST(posts AS DOUBLE) / sum(posts) OVER (PARTITION BY day) AS share FROM c
"""

# Reference SQL (DuckDB): hashtags of Portuguese posts naming the company.
HASHTAG_COUNTS_SQL = f"""
WITH p AS (
    SELECT post_id, strip_accents(lower(text)) AS t FROM ({DEDUPE_POSTS_SQL}) d
    WHERE lang = '{LANGUAGE}' AND text IS NOT NULL
      AND list_contains(regexp_extract_all(strip_accents(lower(text)), '[\\pL\\pM\\pN]+'), '{COMPANY_KEYWORD}')
), tags AS (SELECT post_id, unnest(regexp_extract_all(t, '#([\\pL\\pM\\pN]+)', 1)) AS tag FROM p)
SELECT tag, count(DISTINCT post_id) AS posts, count(*) AS uses FROM tags GROUP BY tag
"""

# Reference SQL (DuckDB): matching posts and authors per line and UTC day.
MENTION_COUNTS_BY_LINE_DAY_SQL = f"""
SELECT LINHA, {_UTC_DAY} AS day, count(*) AS posts, count(DISTINCT author_id) AS authors
FROM ({matches_sql(_LINES_SQL)}) m GROUP BY ALL
"""

# Reference SQL (DuckDB): ten most frequent matching authors per line.
TOP_MENTION_AUTHORS_SQL = f"""
WITH per_author AS (
    SELECT LINHA, author_id, count(*) AS posts FROM ({matches_sql(_LINES_SQL)}) m
    WHERE author_id IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY LINHA ORDER BY posts DESC,
           CAST(author_id AS DECIMAL(38,0)), author_id) AS INTEGER) AS rank FROM per_author
)
SELECT r.LINHA, r.rank, r.author_id, u.username, r.posts
FROM ranked r LEFT JOIN ({LATEST_USER_PROFILES_SQL}) u ON u.user_id = r.author_id
WHERE r.rank <= {TOP_AUTHORS}
"""

# Reference SQL (DuckDB): 2019-12 sales and mentions per catalog line, ranked.
MENTIONS_VS_SALES_SQL = f"""
WITH q AS (
    SELECT LINHA, sum(QTD_VENDA) AS qty FROM ({CONFORM_SALES_SQL}) s
    WHERE strftime(DATA_VENDA, '%Y-%m') = '{YEAR}-{MONTH}' GROUP BY LINHA
), mm AS (
    SELECT LINHA, count(*) AS mentions FROM ({matches_sql(_LINES_SQL)}) m
    WHERE strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') = '{YEAR}-{MONTH}' GROUP BY LINHA
), t AS (
    SELECT c.LINHA, CAST(coalesce(q.qty, 0) AS BIGINT) AS qty, CAST(coalesce(mm.mentions, 0) AS BIGINT) AS mentions
    FROM (SELECT DISTINCT LINHA FROM line_names) c
    LEFT JOIN q ON q.LINHA = c.LINHA LEFT JOIN mm ON mm.LINHA = c.LINHA
)
SELECT LINHA, qty, mentions, CAST(rank() OVER (ORDER BY qty DESC) AS INTEGER) AS sales_rank,
       CAST(rank() OVER (ORDER BY mentions DESC) AS INTEGER) AS mention_rank
FROM t
"""
