"""Protect user fields before curated tables leave the team.

Identifiers become keyed SHA-256 pseudonyms (stable, so joins across
shared tables still work, but not reversible without the key), display
names keep only their first letter, observation times are cut to the day,
and @handles inside shared texts are replaced by pseudonyms.  All of it is
built-in column expressions.  The key travels as a one-row table joined to
the rows, so it stands in no query plan, ``explain`` output or event log.
"""

from __future__ import annotations

import secrets
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_signals.functions.timecols import utc_date

#: Spark hides the values of settings whose names hold "secret".
KEY_SETTING = "spark.sales_signals.mask_secret"
HANDLE_IN_TEXT = r"@([A-Za-z0-9_]+)"


def masking_key(spark: SparkSession, key: str | None = None) -> str:
    """The pseudonym key: the argument, else the session setting.

    A session without one gets a random key for its lifetime, and a warning:
    only tables masked in that session can then be joined by pseudonym.
    """
    key = key or spark.conf.get(KEY_SETTING, None)
    if not key:
        warnings.warn(f"{KEY_SETTING} is not set: pseudonyms hold for this session only", stacklevel=2)
        key = secrets.token_hex(16)
        spark.conf.set(KEY_SETTING, key)
    return key


def _with_key(df: DataFrame, key: str) -> DataFrame:
    """``df`` with the key in the column ``mask_secret``."""
    return df.crossJoin(F.broadcast(df.sparkSession.createDataFrame([(key,)], "mask_secret string")))


def pseudonym(col: Column, key: Column, prefix: str = "u_") -> Column:
    """Keyed, stable pseudonym of a value (null stays null)."""
    digest = F.sha2(F.concat(key, F.lit("\u0000"), col.cast("string")), 256)
    return F.when(col.isNotNull(), F.concat(F.lit(prefix), digest))


def initial_only(col: Column) -> Column:
    return F.when(F.length(col) > 0, F.concat(F.substring(col, 1, 1), F.lit("***")))


def mask_profiles(profiles: DataFrame, key: str) -> DataFrame:
    """Profiles (user_id, name, username, first_seen, last_seen) with
    pseudonymous ids and handles, initials for names and days for times."""
    secret = F.col("mask_secret")
    return _with_key(profiles, key).select(
        pseudonym(F.col("user_id"), secret, "id_").alias("user_key"),
        initial_only(F.col("name")).alias("name"),
        pseudonym(F.lower(F.col("username")), secret, "h_").alias("username"),
        utc_date(F.col("first_seen")).alias("first_seen_day"),
        utc_date(F.col("last_seen")).alias("last_seen_day"),
    )


def mask_handles_in_text(text: Column, key: Column) -> Column:
    """Replace every @handle in a text by its pseudonym."""
    return F.transform(
        F.split(text, r"(?=@)"),
        lambda part: F.when(
            part.rlike(f"^{HANDLE_IN_TEXT}"),
            F.concat(
                F.lit("@"),
                pseudonym(F.lower(F.regexp_extract(part, f"^{HANDLE_IN_TEXT}", 1)), key, "h_"),
                F.regexp_replace(part, f"^{HANDLE_IN_TEXT}", ""),
            ),
        ).otherwise(part),
    )


def mask_final(final: DataFrame, key: str) -> DataFrame:
    """CURATED.FINAL (NOME, TEXTO) with pseudonymous handles everywhere."""
    secret = F.col("mask_secret")
    return _with_key(final, key).select(
        pseudonym(F.lower(F.col("NOME")), secret, "h_").alias("NOME"),
        F.array_join(mask_handles_in_text(F.col("TEXTO"), secret), "").alias("TEXTO"),
    )
