"""Load repaired sales: the raw table, the rows set aside, and the four marts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sales_signals.operators import repair
from sales_signals.operators.conform import SALES_COLUMNS
from sales_signals.plans import flow
from sales_signals.plans.checkpoints import stored
from sales_signals.sources.warehouse import Warehouse


def load_repaired_sales(wh: Warehouse, sheet_rows: DataFrame, workbook_files: DataFrame, brands: DataFrame, lines: DataFrame) -> DataFrame:
    """Replace ``RAW.BASE``, ``RAW.QUARANTINE`` and the marts from rows with catalogue codes and names; returns these rows."""
    wh.create_layers()
    matched = stored(repair.matched_rows(sheet_rows, workbook_files, brands, lines))  # both outputs come from one pass
    wh.write(repair.unmatched_rows(matched), flow.RAW_QUARANTINE)
    repaired = repair.repaired_sales(matched)
    wh.write(repaired.select(*SALES_COLUMNS), flow.RAW_BASE, schema=flow.RAW_BASE_SCHEMA)
    flow.build_sales_marts(wh)
    return repaired
