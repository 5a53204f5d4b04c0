"""Clean views of the post feed and the user observations.

The feed repeats posts (seen again later, exact copies) and users are
observed many times.  These functions reduce each to one current row per id
with a single aggregation (``max_by`` is a partial aggregate, so copies
collapse map-side before the shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POST_COLUMNS = ["post_id", "author_id", "text", "lang", "created_at", "edit_history_ids", "observed_at"]
USER_COLUMNS = ["user_id", "name", "username", "observed_at"]


def dedupe_posts(posts: DataFrame, *extra: str) -> DataFrame:
    """One row per post_id: the copy with the latest observed_at, with how
    many rows and how many distinct observation times the id had.  Further
    columns of that copy are kept if named in ``extra``.

    Two partial aggregations: first per (post_id, observed_at), which folds
    exact copies map-side, then per post_id.  A post observed millions of
    times still sends one partial row per task and key to the shuffle.
    """
    cols = [*(c for c in POST_COLUMNS if c not in ("post_id", "observed_at")), *extra]
    per_time = posts.groupBy("post_id", "observed_at").agg(
        F.any_value(F.struct(*cols)).alias("p"),
        F.count(F.lit(1)).alias("copies"),
    )
    latest = per_time.groupBy("post_id").agg(
        F.max_by(F.struct(F.col("observed_at"), F.col("p")), F.col("observed_at")).alias("l"),
        F.sum("copies").cast("bigint").alias("observations"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_observations"),
    )
    return latest.select(
        "post_id",
        *[F.col(f"l.p.{c}").alias(c) for c in cols],
        F.col("l.observed_at").alias("observed_at"),
        "observations",
        "distinct_observations",
    )


def latest_user_profiles(users: DataFrame) -> DataFrame:
    """One current profile per user_id: name and username of the latest
    observation (ties to the greatest username), its time as last_seen and
    the earliest observation as first_seen.

    The result depends only on the set of observations, so applying them in
    any order, in any batches or twice gives the same profiles.
    """
    latest = users.groupBy("user_id").agg(
        F.max_by(
            F.struct("name", "username", "observed_at"),
            F.struct("observed_at", "username"),
        ).alias("u"),
        F.min("observed_at").alias("first_seen"),
    )
    return latest.select(
        "user_id", "u.name", "u.username", "first_seen", F.col("u.observed_at").alias("last_seen")
    )


def merge_profiles(profiles: DataFrame) -> DataFrame:
    """Combine profiles (user_id, name, username, first_seen, last_seen) into
    one for each account.  The combination is associative, commutative and
    idempotent, so batches may be merged in any order, or twice."""
    merged = profiles.groupBy("user_id").agg(
        F.max_by(F.struct("name", "username"), F.struct("last_seen", "username")).alias("u"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return merged.select("user_id", "u.name", "u.username", "first_seen", "last_seen")


# Reference SQL (DuckDB): one row per post, latest observation, with counts.
DEDUPE_POSTS_SQL = """
WITH ranked AS (
    SELECT *, count(*) OVER (PARTITION BY post_id) AS observations,
           row_number() OVER (PARTITION BY post_id ORDER BY observed_at DESC) AS rn
    FROM social_posts
), times AS (
    SELECT post_id, count(DISTINCT observed_at) AS distinct_observations FROM social_posts GROUP BY post_id
)
SELECT r.post_id, author_id, text, lang, created_at, edit_history_ids, observed_at,
       observations, distinct_observations
FROM ranked r JOIN times t ON r.post_id = t.post_id
WHERE rn = 1
"""

# Reference SQL (DuckDB): current profile per user.
LATEST_USER_PROFILES_SQL = """
SELECT user_id, name, username, first_seen, observed_at AS last_seen FROM (
    SELECT *, min(observed_at) OVER (PARTITION BY user_id) AS first_seen,
           row_number() OVER (PARTITION BY user_id ORDER BY observed_at DESC, username DESC) AS rn
    FROM social_users
) WHERE rn = 1
"""
