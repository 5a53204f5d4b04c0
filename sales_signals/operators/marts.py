"""Sales marts: quantity totals by month, brand and product line.

All four marts roll up from one finest-grain aggregate (brand, line, year,
month).  Computing that once and rolling it up means the large sales table is
scanned and shuffled a single time; the roll-ups only touch a few thousand
groups.  Names group exactly as stored: no trimming or case folding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_signals.functions.cells import month_text, year_text
from sales_signals.operators.conform import CONFORM_SALES_SQL

# Mart name to its grouping keys.
MART_KEYS = {
    "TABELA_1": ["ANO", "MES"],
    "TABELA_2": ["MARCA", "LINHA"],
    "TABELA_3": ["MARCA", "ANO", "MES"],
    "TABELA_4": ["LINHA", "ANO", "MES"],
}
FINEST_KEYS = ["MARCA", "LINHA", "ANO", "MES"]


def with_period(sales: DataFrame, date_col: str = "DATA_VENDA") -> DataFrame:
    """Add ANO ('yyyy') and MES ('MM') strings derived from the sale date."""
    return sales.withColumns({"ANO": year_text(F.col(date_col)), "MES": month_text(F.col(date_col))})


def total_by(df: DataFrame, keys: list[str], measure: str = "QTD_VENDA") -> DataFrame:
    """Sum ``measure`` per ``keys`` as BIGINT, aliased back to ``measure``."""
    return df.groupBy(*keys).agg(F.sum(measure).cast("bigint").alias(measure))


def sales_by_brand_line_month(sales: DataFrame) -> DataFrame:
    """Finest grain from which every mart rolls up."""
    return total_by(with_period(sales).select(*FINEST_KEYS, "QTD_VENDA"), FINEST_KEYS)


def mart(sales: DataFrame, name: str, finest: DataFrame | None = None) -> DataFrame:
    """One mart, rolled up from ``finest`` when given, else from sales rows."""
    keys = MART_KEYS[name]
    if finest is not None:
        return total_by(finest, keys)
    return total_by(with_period(sales).select(*keys, "QTD_VENDA"), keys)


def sales_by_month(sales: DataFrame) -> DataFrame:
    return mart(sales, "TABELA_1")


def sales_by_brand_line(sales: DataFrame) -> DataFrame:
    return mart(sales, "TABELA_2")


def sales_by_brand_month(sales: DataFrame) -> DataFrame:
    return mart(sales, "TABELA_3")


def sales_by_line_month(sales: DataFrame) -> DataFrame:
    return mart(sales, "TABELA_4")


def build_marts(finest: DataFrame) -> dict[str, DataFrame]:
    """All four marts, rolled up from the finest-grain aggregate."""
    return {name: mart(None, name, finest) for name in MART_KEYS}


def stacked_marts(marts: dict[str, DataFrame]) -> DataFrame:
    """Stack marts into one frame; keys a mart lacks are null."""
    frames = [
        m.select(
            F.lit(name).alias("mart"),
            *[
                (F.col(c) if c in MART_KEYS[name] else F.lit(None).cast("string")).alias(c)
                for c in FINEST_KEYS
            ],
            "QTD_VENDA",
        )
        for name, m in marts.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def sales_grouping_sets(sales: DataFrame) -> DataFrame:
    """Totals for all 16 subsets of (MARCA, LINHA, ANO, MES).

    Expressed as a cube over the finest-grain aggregate, so the expand step
    multiplies only the (small) pre-aggregated rows, not the sales rows.
    """
    finest = sales_by_brand_line_month(sales)
    return finest.cube(*FINEST_KEYS).agg(
        F.grouping_id(*FINEST_KEYS).cast("int").alias("grouping_level"),
        F.sum("QTD_VENDA").cast("bigint").alias("QTD_VENDA"),
    ).select("grouping_level", *FINEST_KEYS, "QTD_VENDA")


def mart_reconciliation(sales: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    """Per mart: groups, mart total, raw total and whether they balance."""
    # A global aggregate is exactly one row, so broadcasting it is bounded.
    raw_total = sales.agg(F.sum("QTD_VENDA").cast("bigint").alias("raw_total")).withColumn("one", F.lit(1))
    per_mart = stacked_marts(marts).groupBy("mart").agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("QTD_VENDA").cast("bigint").alias("mart_total"),
    ).withColumn("one", F.lit(1))
    return per_mart.join(F.broadcast(raw_total), "one").select(
        "mart",
        "groups",
        "mart_total",
        "raw_total",
        F.coalesce(F.col("mart_total") == F.col("raw_total"), F.lit(False)).alias("balanced"),
    )


def _mart_sql(keys: list[str]) -> str:
    k = ", ".join(keys)
    return f"""
SELECT {k}, CAST(sum(QTD_VENDA) AS BIGINT) AS QTD_VENDA
FROM (SELECT strftime(DATA_VENDA, '%Y') AS ANO, strftime(DATA_VENDA, '%m') AS MES, MARCA, LINHA, QTD_VENDA
      FROM ({CONFORM_SALES_SQL}) s) p
GROUP BY {k}
"""


# Reference SQL (DuckDB) for each mart and the finest grain.
SALES_BY_MONTH_SQL = _mart_sql(MART_KEYS["TABELA_1"])
SALES_BY_BRAND_LINE_SQL = _mart_sql(MART_KEYS["TABELA_2"])
SALES_BY_BRAND_MONTH_SQL = _mart_sql(MART_KEYS["TABELA_3"])
SALES_BY_LINE_MONTH_SQL = _mart_sql(MART_KEYS["TABELA_4"])
SALES_BY_BRAND_LINE_MONTH_SQL = _mart_sql(FINEST_KEYS)

# Reference SQL (DuckDB): all sixteen roll-ups of brand, line, year and month.
SALES_GROUPING_SETS_SQL = f"""
SELECT CAST(grouping(MARCA, LINHA, ANO, MES) AS INTEGER) AS grouping_level, MARCA, LINHA, ANO, MES,
       CAST(sum(QTD_VENDA) AS BIGINT) AS QTD_VENDA
FROM (SELECT MARCA, LINHA, strftime(DATA_VENDA, '%Y') AS ANO, strftime(DATA_VENDA, '%m') AS MES, QTD_VENDA
      FROM ({CONFORM_SALES_SQL}) s) p
GROUP BY CUBE (MARCA, LINHA, ANO, MES)
"""
