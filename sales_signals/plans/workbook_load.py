"""Load yearly sales workbooks, stored as files, into the raw sales table.

Workbooks are read in parallel and their first sheets are
stacked by column name.  Rows whose six values are all valid replace
``RAW.BASE``; the others go to ``RAW.QUARANTINE`` with the first column that
fails, and files that can't be read to ``RAW.UNREADABLE_WORKBOOKS``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_signals.operators import conform
from sales_signals.plans.checkpoints import stored
from sales_signals.plans.flow import RAW_BASE, RAW_BASE_SCHEMA, RAW_QUARANTINE, NoWorkbookError
from sales_signals.sources.warehouse import Warehouse
from sales_signals.sources.workbooks import read_first_sheets

RAW_UNREADABLE = "RAW.UNREADABLE_WORKBOOKS"


def classified_cells(cells: DataFrame) -> DataFrame:
    """Rows read from workbooks with typed values and the first failing column.

    Codes, quantities and dates may be numbers or text; a name must be text.
    """
    values = [F.col(f"{c}.value").alias(c) for c in conform.SALES_COLUMNS]
    texts = [F.col(f"{c}.is_text").alias(f"{c}__text") for c in conform.NAME_COLUMNS]
    rows = conform.typed_cells(cells.select("workbook_id", "row_num", "date_system", *values, *texts))
    rows = rows.withColumns({f"{c}__typed": F.when(F.col(f"{c}__text"), F.col(c)) for c in conform.NAME_COLUMNS})
    return rows.withColumn("failed_column", conform.first_failed_column())


def load_workbooks(wh: Warehouse, workbooks: DataFrame, pattern: str = conform.YEARLY_WORKBOOK) -> DataFrame:
    """Replace ``RAW.BASE`` with the valid sales of all matching workbooks; returns them with their workbook and row.

    ``workbooks`` holds ``workbook_id``, ``file_name`` and ``content``.  If no
    file name matches, nothing is stored.
    """
    wh.create_layers()
    wh.create_table(RAW_BASE, RAW_BASE_SCHEMA)
    files = workbooks.where(F.col("file_name").rlike(pattern))
    if files.select("workbook_id").limit(1).count() == 0:
        raise NoWorkbookError(f"no file name matches {pattern}")
    # Parsed once; everything below reads the stored cells.
    cells = stored(read_first_sheets(files, conform.SALES_COLUMNS))
    unreadable = cells.where("error is not null").select("workbook_id", "error")
    wh.write(files.select("workbook_id", "file_name").join(unreadable, "workbook_id"), RAW_UNREADABLE)
    rows = classified_cells(cells.where("error is null").join(unreadable, "workbook_id", "left_anti"))
    rejected = rows.where("failed_column is not null").select("workbook_id", "row_num", "failed_column", conform.failed_raw_value().alias("raw_value"))
    wh.write(rejected, RAW_QUARANTINE)
    valid = rows.where("failed_column is null").select("workbook_id", "row_num", *[F.col(f"{c}__typed").alias(c) for c in conform.SALES_COLUMNS])
    wh.write(valid.select(*conform.SALES_COLUMNS), RAW_BASE, schema=RAW_BASE_SCHEMA)
    return valid
