"""Compare a Spark result with a DuckDB reference query as multisets."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = [
    "sheet_rows", "workbook_files", "listing_pages", "social_posts", "social_users",
    "search_responses", "brand_names", "line_names",
]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def multiset(rows) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def assert_same(spark_df, folder: str, sql: str) -> int:
    cols, expected = duckdb_rows(folder, sql)
    got = spark_df.select(*cols).collect()
    a, b = multiset(got), multiset(expected)
    if a != b:
        missing = [r for r in b if r not in a][:5]
        extra = [r for r in a if r not in b][:5]
        raise AssertionError(
            f"{len(a)} rows from Spark, {len(b)} expected; missing {missing}; unexpected {extra}"
        )
    return len(a)
