"""UTC calendar parts of timestamps, independent of the session time zone.

Spark renders TIMESTAMP values in the session's zone; these helpers work on
the microseconds since the epoch instead, so a day or hour is always the
UTC one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def utc_month(ts: Column) -> Column:
    """'yyyy-MM' of the UTC date."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in whole seconds, truncated toward zero."""
    return ((F.unix_micros(end) - F.unix_micros(start)) / 1_000_000).cast("long")
