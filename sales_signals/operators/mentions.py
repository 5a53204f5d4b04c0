"""Find posts that mention the company together with a product line.

A post mentions a line when it is in the chosen language and its folded
words contain the company keyword and every folded word of the line name.
Matching is an equi-join of post words against one anchor word of each line;
the line's other words are then checked within the row.  Posts are filtered
before copies of them are dropped, so the language filter reaches the scan
and only company posts are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sales_signals.functions.text import fold_text, folded_words, folded_words_of
from sales_signals.operators.feed import DEDUPE_POSTS_SQL, LATEST_USER_PROFILES_SQL, dedupe_posts, latest_user_profiles

COMPANY_KEYWORD = "aromata"
LANGUAGE = "pt"
RECENT_LIMIT = 50


def search_terms(lines: DataFrame, keyword: str = COMPANY_KEYWORD, lang: str = LANGUAGE,
                 line_col: str = "LINHA") -> DataFrame:
    """Per distinct line text: keyword then the line's folded words, no repeats."""
    kw = fold_text(keyword)
    return (
        lines.select(line_col)
        .where(F.col(line_col).isNotNull())
        .distinct()
        .select(
            line_col,
            F.array_distinct(F.concat(F.array(F.lit(kw)), folded_words(F.col(line_col)))).alias("terms"),
            F.lit(lang).alias("lang"),
        )
    )


def post_words(posts: DataFrame, keyword: str = COMPANY_KEYWORD, lang: str = LANGUAGE) -> DataFrame:
    """Candidate posts (language matches, keyword present) with folded words.

    Words that ``posts`` brings along are used as they are.
    """
    candidates = posts.where((F.col("lang") == lang) & F.col("text").isNotNull())
    if "words" not in posts.columns:
        candidates = candidates.withColumn("words", folded_words(F.col("text")))
    return candidates.where(F.array_contains("words", fold_text(keyword)))


def company_feed(posts: DataFrame, keyword: str = COMPANY_KEYWORD, lang: str = LANGUAGE) -> DataFrame:
    """Posts of the raw feed that name the keyword, one row per id, with their folded ``words``.

    Copies of a post have the same text and language, so it makes no
    difference to the result that they are filtered first.
    """
    return dedupe_posts(post_words(posts, keyword, lang), "words")


def keyword_match_posts(posts: DataFrame, line: str, keyword: str = COMPANY_KEYWORD,
                        lang: str = LANGUAGE) -> DataFrame:
    """Posts naming the keyword and every word of one line (a parameter).

    With a single line the terms are known on the driver, so the test is a
    plain filter without a join.
    """
    kw = fold_text(keyword)
    needed = [kw] + [w for w in folded_words_of(line) if w != kw]
    candidates = post_words(posts, keyword, lang)
    cond = F.lit(True)
    for w in needed:
        cond = cond & F.array_contains("words", w)
    return candidates.where(cond).drop("words")


def decimal_id(col: str) -> F.Column:
    """Numeric id text as a decimal, so ids order as numbers."""
    return F.col(col).try_cast("decimal(38,0)")


def newest_first() -> list:
    return [F.col("created_at").desc(), decimal_id("post_id").desc()]


def within(posts: DataFrame, since=None, until=None) -> DataFrame:
    """Keep posts created in [since, until); either bound may be None."""
    if since is not None:
        posts = posts.where(F.col("created_at") >= F.lit(since))
    if until is not None:
        posts = posts.where(F.col("created_at") < F.lit(until))
    return posts


def recent_mentions(matches: DataFrame, limit: int = RECENT_LIMIT, since=None, until=None) -> DataFrame:
    """The ``limit`` newest matches, ranked from 1.

    The global order plus limit plans as a top-k (TakeOrderedAndProject):
    each task keeps its own ``limit`` newest rows, and only those reach the
    final merge.
    """
    top = within(matches, since, until).orderBy(*newest_first()).limit(limit)
    w = Window.orderBy(*newest_first())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "post_id", "author_id", "text", "created_at",
    )


def recent_mentions_per_line(matches: DataFrame, limit: int = RECENT_LIMIT,
                             line_col: str = "LINHA") -> DataFrame:
    """Per line, the ``limit`` newest matches.

    A ``row_number() <= limit`` filter lets Spark insert a group limit
    before the shuffle, so a line that holds most matches still only sends
    ``limit`` rows per task to the final sort.
    """
    w = Window.partitionBy(line_col).orderBy(*newest_first())
    return (
        matches.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= limit)
        .select(line_col, "rank", "post_id", "created_at")
    )


def authors_profiles(recent: DataFrame, users: DataFrame) -> DataFrame:
    """Current profiles of the authors of ``recent`` only.

    ``recent`` is bounded by the limit, so its author ids are broadcast and
    the user observations are semi-joined before they are aggregated; only
    the observations of those authors are shuffled.
    """
    ids = recent.select(F.col("author_id").alias("user_id")).where(F.col("user_id").isNotNull()).distinct()
    return latest_user_profiles(users.join(F.broadcast(ids), "user_id", "left_semi"))


def posts_with_authors(recent: DataFrame, users: DataFrame) -> DataFrame:
    """Attach the author's handle to each kept post (inner join on author)."""
    profiles = authors_profiles(recent, users)
    joined = F.broadcast(recent.select("post_id", "author_id", "text")).join(
        profiles, F.col("author_id") == profiles["user_id"], "inner"
    )
    return joined.select(
        "post_id", F.col("username").alias("NOME"), F.col("text").alias("TEXTO")
    ).where(F.col("NOME").isNotNull() & F.col("TEXTO").isNotNull())


def mention_authors(recent: DataFrame, users: DataFrame) -> DataFrame:
    """Each author of the kept posts once, with profile and post count."""
    counts = recent.where(F.col("author_id").isNotNull()).groupBy("author_id").agg(
        F.count(F.lit(1)).alias("posts")
    )
    profiles = authors_profiles(recent, users)
    return profiles.join(F.broadcast(counts), profiles["user_id"] == counts["author_id"], "inner").select(
        "user_id", "name", "username", "posts"
    )


def matches_sql(lines_sql: str) -> str:
    """DuckDB text of matching (LINHA, post) pairs for the lines of ``lines_sql``."""
    return f"""
    WITH posts AS ({DEDUPE_POSTS_SQL}),
    cand AS (
        SELECT post_id, author_id, text, created_at,
               list_distinct(regexp_extract_all(strip_accents(lower(text)), '[\\pL\\pM\\pN]+')) AS words
        FROM posts WHERE lang = '{LANGUAGE}' AND text IS NOT NULL
    ),
    lines AS (
        SELECT DISTINCT LINHA,
               regexp_extract_all(strip_accents(lower(LINHA)), '[\\pL\\pM\\pN]+') AS lw
        FROM ({lines_sql}) l WHERE LINHA IS NOT NULL
    )
    SELECT l.LINHA, c.post_id, c.author_id, c.text, c.created_at
    FROM cand c, lines l
    WHERE list_contains(c.words, '{COMPANY_KEYWORD}') AND list_has_all(c.words, l.lw)
    """


# Reference SQL (DuckDB): posts matching the keyword and line PERFUMARIA.
KEYWORD_MATCH_POSTS_SQL = f"""
SELECT post_id, author_id, text, created_at
FROM ({matches_sql("SELECT 'PERFUMARIA' AS LINHA")}) m
"""

# Reference SQL (DuckDB): the 50 newest of those matches.
RECENT_MENTIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, CAST(post_id AS DECIMAL(38,0)) DESC) AS INTEGER) AS rank,
       post_id, author_id, text, created_at
FROM ({KEYWORD_MATCH_POSTS_SQL}) m
ORDER BY created_at DESC, CAST(post_id AS DECIMAL(38,0)) DESC
LIMIT {RECENT_LIMIT}
"""


def anchored_terms(terms: DataFrame, line_col: str = "LINHA", keyword: str = COMPANY_KEYWORD) -> DataFrame:
    """Per line: one anchor word (its first word besides the keyword, or
    the keyword itself when it has no other) and the remaining words."""
    kw = fold_text(keyword)
    other = F.array_remove("terms", kw)
    return terms.select(
        line_col,
        F.coalesce(F.get(other, 0), F.lit(kw)).alias("anchor"),
        F.when(F.size(other) > 1, F.slice(other, F.lit(2), F.size(other))).otherwise(F.array()).alias("rest"),
    )


def match_lines(posts: DataFrame, terms: DataFrame, line_col: str = "LINHA",
                          keyword: str = COMPANY_KEYWORD, lang: str = LANGUAGE) -> DataFrame:
    """(line, post) pairs where the post holds every term of the line.

    ``terms`` is the output of :func:`search_terms`; the pairs have the post
    columns plus ``line_col``.

    Each candidate post is joined to the lines whose anchor word it holds
    (an equi-join against the small line table), then the line's other
    words are checked inside the row.  Having no stateful step, it runs
    unchanged on a stream.
    """
    candidates = post_words(posts, keyword, lang)
    lines = anchored_terms(terms, line_col, keyword)
    pairs = candidates.select("*", F.explode("words").alias("anchor")).join(lines, "anchor")
    held = F.forall("rest", lambda t: F.array_contains(F.col("words"), t))
    return pairs.where(held).drop("anchor", "rest", "words")


# Reference SQL (DuckDB): handle and text of the 50 newest PERFUMARIA matches.
POSTS_WITH_AUTHORS_SQL = f"""
SELECT r.post_id, u.username AS NOME, r.text AS TEXTO
FROM ({RECENT_MENTIONS_SQL}) r JOIN ({LATEST_USER_PROFILES_SQL}) u ON u.user_id = r.author_id
WHERE u.username IS NOT NULL AND r.text IS NOT NULL
"""

# Reference SQL (DuckDB): each author of those posts once, with profile.
MENTION_AUTHORS_SQL = f"""
SELECT u.user_id, u.name, u.username, count(*) AS posts
FROM ({RECENT_MENTIONS_SQL}) r JOIN ({LATEST_USER_PROFILES_SQL}) u ON u.user_id = r.author_id
GROUP BY ALL
"""
