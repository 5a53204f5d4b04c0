"""Readers for the input tables.

Each table is one Parquet dataset under a folder; readers return lazy
DataFrames so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = [
    "brand_names", "line_names", "listing_pages", "workbook_files", "sheet_rows", "social_users", "social_posts",
    "search_responses", "post_links", "labelled_posts", "raw_workbooks",
]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sheet_rows")


def workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "workbook_files")


def listing_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listing_pages")


def social_posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "social_posts")


def social_users(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "social_users")


def search_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "search_responses")


def brand_names(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "brand_names")


def line_names(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "line_names")
