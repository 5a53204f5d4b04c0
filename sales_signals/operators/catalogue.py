"""A catalogue of the input tables: size, gaps and variety of every column.

Each table is scanned once.  Spark counts all its columns' distinct values in
one aggregation, in which every task first drops the repeats it sees.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, MapType, StringType

#: Columns about persons: account ids, handles and display names, and what people wrote, alone or within a response.
SENSITIVE = {
    "social_users": {"user_id", "name", "username"},
    "social_posts": {"author_id", "text"},
    "search_responses": {"body"},
    "labelled_posts": {"text"},
}
#: Longer texts and bytes are told apart by a digest, so that whole files are not sent around.
LONG_VALUE = 64


def _comparable(column: Column, kind: DataType) -> Column:
    if isinstance(kind, MapType):  # maps have no order of their own
        return F.array_sort(F.map_entries(column))
    if isinstance(kind, (BinaryType, StringType)):
        # A digest is as long as no value that stands for itself.
        value = column.cast("binary")
        return F.when(F.octet_length(value) >= LONG_VALUE, F.unhex(F.sha2(value, 512))).otherwise(value)
    return column


def profile_table(name: str, table: DataFrame) -> DataFrame:
    """One row for each column: ``rows``, ``nulls``, ``distinct_values`` (exact, null not counted) and whether it is ``sensitive``."""
    fields = table.schema.fields
    values = table.select(*[_comparable(F.col(f"`{f.name}`"), f.dataType).alias(f"value_{i}") for i, f in enumerate(fields)])
    counts = values.agg(
        F.count("*").alias("rows"),
        *[F.count(f"value_{i}").alias(f"filled_{i}") for i in range(len(fields))],
        *[F.count_distinct(f"value_{i}").alias(f"distinct_{i}") for i in range(len(fields))],
    )
    columns = [
        F.struct(
            F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"), "rows",
            (F.col("rows") - F.col(f"filled_{i}")).alias("nulls"), F.col(f"distinct_{i}").alias("distinct_values"),
            F.lit(f.name in SENSITIVE.get(name, ())).alias("sensitive"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.explode(F.array(*columns)).alias("column")).select("column.*")


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """The profiles of several tables, by name, as one."""
    return reduce(DataFrame.unionByName, [profile_table(name, table) for name, table in tables.items()])
