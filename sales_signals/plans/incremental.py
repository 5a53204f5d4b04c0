"""Load only new and changed workbook files, and bring the marts up to date.

``RAW.BASE`` is kept by file, so a changed file replaces its own rows and no
others.  Each file's sums by brand, line and month are kept as well; they are
far fewer than its rows, and all marts add up from them.  Which files are
loaded, and in which state, is recorded last: a load that stops before is
repeated as a whole and ends in the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_signals.operators import conform, marts
from sales_signals.plans.checkpoints import stored
from sales_signals.plans.flow import MART_TABLES, RAW_BASE, RAW_BASE_SCHEMA, mart_schema
from sales_signals.sources.warehouse import Warehouse, conform_to_schema

LOADED_FILES = "RAW.LOADED_FILES"
FILE_SUMS = "STANDARDIZED.SALES_BY_FILE"
#: Up to so many files are named in the filter, so that the scan skips the blocks of others.
NAMED_FILES = 1000


def _kept_by_file(wh: Warehouse) -> bool:
    """Whether the tables come from such loads; any other load of ``RAW.BASE`` makes all files new."""
    return all(map(wh.exists, (LOADED_FILES, FILE_SUMS, RAW_BASE))) and "file_id" in wh.read(RAW_BASE).columns


def _replace_rows(wh: Warehouse, rows: DataFrame, files: DataFrame, by_file: bool) -> None:
    """Put the files' rows in place of those that ``RAW.BASE`` holds of them."""
    typed = conform_to_schema(rows, RAW_BASE_SCHEMA, "file_id")
    if not by_file:
        wh.write(typed, RAW_BASE, partition_by=["file_id"])
        return
    base = wh.read(RAW_BASE)
    emptied = base.select("file_id").distinct().join(files, "file_id", "left_semi").join(rows, "file_id", "left_anti")
    if emptied.limit(1).count():  # partitions are only replaced by rows, so such files need a whole new version
        kept = base.join(files.select("file_id"), "file_id", "left_anti")
        wh.write(kept.unionByName(typed), RAW_BASE, partition_by=["file_id"])
    else:
        wh.replace_partitions(typed, RAW_BASE, "file_id")


def refresh_sales(wh: Warehouse, sheet_rows: DataFrame, workbook_files: DataFrame, pattern: str = conform.YEARLY_WORKBOOK) -> DataFrame:
    """Load files that are new or were modified since they were loaded, and update the four marts.

    Returns what happened to ``TABELA_4``: for each line and month of which
    the loaded files hold sales, the total before (``old_qtd``, null if there
    was none) and after.  Without such files nothing changes and there are no
    rows.
    """
    wh.create_layers()
    by_file = _kept_by_file(wh)
    files = workbook_files.where(F.col("file_name").rlike(pattern))
    if by_file:
        files = files.join(wh.read(LOADED_FILES), ["file_id", "modified_at"], "left_anti")
    files = stored(files)
    names = [r.file_id for r in files.select("file_id").limit(NAMED_FILES + 1).collect()]
    month_keys = marts.MART_KEYS["TABELA_4"]
    if not names and by_file:
        return wh.spark.createDataFrame([], ", ".join([*(f"{k} string" for k in month_keys), "old_qtd long", "QTD_VENDA long"]))
    if len(names) <= NAMED_FILES:
        sheet_rows = sheet_rows.where(F.col("file_id").isin(names))
    rows = stored(conform.conformed_from_classified(conform.classified_rows(sheet_rows, files, pattern=None)))
    _replace_rows(wh, rows, files, by_file)

    sums = marts.with_period(rows).groupBy("file_id", *marts.FINEST_KEYS).agg(F.sum("QTD_VENDA").cast("long").alias("QTD_VENDA"))
    if by_file:
        sums = wh.read(FILE_SUMS).join(files, "file_id", "left_anti").unionByName(sums)
    wh.write(sums, FILE_SUMS)

    table_4 = MART_TABLES["TABELA_4"]
    before = wh.read(table_4) if wh.exists(table_4) else wh.spark.createDataFrame([], mart_schema("TABELA_4"))
    finest = stored(marts.total_by(wh.read(FILE_SUMS), marts.FINEST_KEYS))
    for name, mart in marts.build_marts(finest).items():
        wh.write(mart, MART_TABLES[name], schema=mart_schema(name))

    loaded = files.select("file_id", "modified_at")
    if by_file:
        loaded = loaded.unionByName(wh.read(LOADED_FILES).join(files, "file_id", "left_anti"))
    wh.write(loaded, LOADED_FILES)
    touched = marts.with_period(rows).select(*month_keys).distinct()
    return touched.join(wh.read(table_4), month_keys).join(before.withColumnRenamed("QTD_VENDA", "old_qtd"), month_keys, "left").select(*month_keys, "old_qtd", "QTD_VENDA")
