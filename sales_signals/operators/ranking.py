"""Best-selling lines from the line-month mart.

The mart has one row per line and month, so it is small next to the sales;
still, nothing here is collected: the chosen month's maximum stays a
one-row DataFrame and is joined back where it is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sales_signals.operators.marts import SALES_BY_LINE_MONTH_SQL

YEAR = "2019"
MONTH = "12"


def in_month(line_month: DataFrame, year: str = YEAR, month: str = MONTH) -> DataFrame:
    """Rows of one month; ANO and MES are compared as strings."""
    return line_month.where((F.col("ANO") == year) & (F.col("MES") == month))


def period_max(line_month: DataFrame, year: str = YEAR, month: str = MONTH) -> DataFrame:
    """Exactly one row: the month's largest line total, null when empty."""
    return in_month(line_month, year, month).agg(F.max("QTD_VENDA").cast("bigint").alias("QTD_VENDA"))


def rows_equal_period_max(line_month: DataFrame, year: str = YEAR, month: str = MONTH) -> DataFrame:
    """Line-month rows of *any* month whose total equals the month's maximum.

    This keeps the original warehouse query's behavior, where only the
    subquery was limited to the month.  The maximum is a single row, so it is
    broadcast into an equi-join on the total.
    """
    m = period_max(line_month, year, month)
    return line_month.join(F.broadcast(m), "QTD_VENDA").select("LINHA", "ANO", "MES", "QTD_VENDA")


def best_selling_line(line_month: DataFrame, year: str = YEAR, month: str = MONTH) -> DataFrame:
    """The month's line with the largest total; ties go to the smallest name."""
    return (
        in_month(line_month, year, month)
        .orderBy(F.col("QTD_VENDA").desc(), F.col("LINHA").asc())
        .limit(1)
        .select("LINHA", "QTD_VENDA")
    )


def best_line_per_month(line_month: DataFrame) -> DataFrame:
    """Per month: winning line, its total and the gap to the runner-up."""
    w = Window.partitionBy("ANO", "MES").orderBy(F.col("QTD_VENDA").desc(), F.col("LINHA").asc())
    top2 = line_month.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= 2)
    return top2.groupBy("ANO", "MES").agg(
        F.max(F.when(F.col("rn") == 1, F.col("LINHA"))).alias("LINHA"),
        F.max(F.when(F.col("rn") == 1, F.col("QTD_VENDA"))).alias("QTD_VENDA"),
        F.max(F.when(F.col("rn") == 2, F.col("QTD_VENDA"))).alias("second"),
    ).select(
        "ANO", "MES", "LINHA", "QTD_VENDA",
        (F.col("QTD_VENDA") - F.col("second")).cast("bigint").alias("runner_up_gap"),
    )


def _line_month_sql() -> str:
    return SALES_BY_LINE_MONTH_SQL


# Reference SQL (DuckDB): the largest line total of 2019-12.
PERIOD_MAX_SQL = f"""
SELECT CAST(max(QTD_VENDA) AS BIGINT) AS QTD_VENDA
FROM ({_line_month_sql()}) m WHERE ANO = '{YEAR}' AND MES = '{MONTH}'
"""

# Reference SQL (DuckDB): line-month rows of any month equal to that maximum.
ROWS_EQUAL_PERIOD_MAX_SQL = f"""
SELECT LINHA, ANO, MES, QTD_VENDA FROM ({_line_month_sql()}) m
WHERE QTD_VENDA = ({PERIOD_MAX_SQL})
"""

# Reference SQL (DuckDB): best line of 2019-12, ties to the smallest name.
BEST_SELLING_LINE_SQL = f"""
SELECT LINHA, QTD_VENDA FROM ({_line_month_sql()}) m
WHERE ANO = '{YEAR}' AND MES = '{MONTH}'
ORDER BY QTD_VENDA DESC, LINHA ASC LIMIT 1
"""

# Reference SQL (DuckDB): best line of every month and its lead over the runner-up.
BEST_LINE_PER_MONTH_SQL = f"""
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY ANO, MES ORDER BY QTD_VENDA DESC, LINHA) AS rn
    FROM ({_line_month_sql()}) m
)
SELECT a.ANO, a.MES, a.LINHA, a.QTD_VENDA, a.QTD_VENDA - b.QTD_VENDA AS runner_up_gap
FROM r a LEFT JOIN r b ON a.ANO = b.ANO AND a.MES = b.MES AND b.rn = 2
WHERE a.rn = 1
"""

# SQL over the stored marts: the lines of every month whose total equals the best of one month.
LINES_AT_PERIOD_MAX = f"""
SELECT mart.LINHA
FROM STANDARDIZED.TABELA_4 AS mart
JOIN (SELECT max(QTD_VENDA) AS most FROM STANDARDIZED.TABELA_4 WHERE ANO = '{YEAR}' AND MES = '{MONTH}') AS best
  ON mart.QTD_VENDA = best.most
"""

# Reference SQL (DuckDB) for the answer to that query over the stored marts.
STORED_LINES_AT_PERIOD_MAX_SQL = f"SELECT LINHA FROM ({ROWS_EQUAL_PERIOD_MAX_SQL}) r"
