"""Merge rows into a stored table, rewriting only the partitions they fall into."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_signals.operators.feed import latest_user_profiles, merge_profiles
from sales_signals.plans.checkpoints import stored
from sales_signals.sources.warehouse import Warehouse

PROFILES = "CURATED.PROFILES"
#: Accounts are spread over so many partitions by a hash of their id.
PROFILE_BUCKETS = 64


def upsert(wh: Warehouse, name: str, rows: DataFrame, partition: str, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Merge ``rows`` into table ``name``, which is laid out by the column ``partition``.

    ``merge`` gets the new rows and the stored ones of the partitions they
    touch, and returns what these partitions hold from then on.  If it gives
    the same result in any order and when repeated, so does this.
    """
    rows = stored(rows)
    if not wh.exists(name):
        wh.write(merge(rows), name, partition_by=[partition])
        return
    touched = [row[0] for row in rows.select(partition).distinct().collect()]
    if touched:
        current = wh.read(name).where(F.col(partition).isin(touched))
        # Stored first, as a table can't be read while its files are replaced.
        wh.replace_partitions(stored(merge(current.unionByName(rows))), name, partition)


def upsert_profiles(wh: Warehouse, observations: DataFrame) -> None:
    """Bring the stored profiles up to date with observations of accounts, in any order and any number of times."""
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(PROFILE_BUCKETS)).cast("int")
    profiles = latest_user_profiles(observations).withColumn("bucket", bucket)
    upsert(wh, PROFILES, profiles, "bucket", lambda both: merge_profiles(both).withColumn("bucket", bucket))
