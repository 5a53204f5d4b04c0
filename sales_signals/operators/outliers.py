"""Sales rows with a quantity far beyond the usual, such as a misplaced decimal point."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sales_signals.operators.conform import CONFORM_SALES_SQL

#: A quantity is implausible beyond so many times its line's usual one.
TIMES = 50


def month_leaders(line_months: DataFrame) -> DataFrame:
    """Per month, the lines with the largest and second largest total; ties go to the smaller name."""
    order = Window.partitionBy("month").orderBy(F.col("total").desc(), "LINHA")
    ranked = line_months.withColumn("place", F.row_number().over(order)).where("place <= 2")
    line = F.struct("total", "LINHA")
    return ranked.groupBy("month").agg(*[F.max(F.when(F.col("place") == place, line)).alias(name) for place, name in ((1, "first"), (2, "second"))])


def implausible_quantities(sales: DataFrame, times: float = TIMES) -> DataFrame:
    """Sales and returns of more than ``times`` their line's median quantity.

    ``decides`` tells whether the month would have another best-selling line
    without this row.  Only the two leading lines of a month matter for that,
    so no row is compared with others.
    """
    size = F.abs(F.col("QTD_VENDA").cast("double"))
    usual = sales.where("QTD_VENDA <> 0").groupBy("ID_LINHA").agg(F.median(size).alias("typical_qty"))
    month = F.trunc("DATA_VENDA", "month").alias("month")
    line_months = sales.groupBy("LINHA", month).agg(F.sum("QTD_VENDA").alias("total"), F.count("*").alias("rows"))
    found = sales.join(usual, "ID_LINHA").where(size > times * F.col("typical_qty")).withColumn("month", month)
    placed = found.join(line_months, ["LINHA", "month"]).join(month_leaders(line_months), "month")
    rival = F.when(F.col("first.LINHA") == F.col("LINHA"), F.col("second")).otherwise(F.col("first"))
    left = F.col("total") - F.col("QTD_VENDA")
    leads = (left > rival["total"]) | ((left == rival["total"]) & (F.col("LINHA") < rival["LINHA"]))
    best = F.when((F.col("rows") > 1) & (rival.isNull() | leads), F.col("LINHA")).otherwise(rival["LINHA"])
    return placed.select(
        "file_id", "row_num", "ID_LINHA", "LINHA", "DATA_VENDA", "QTD_VENDA", "typical_qty", F.coalesce(best != F.col("first.LINHA"), F.lit(False)).alias("decides"),
    )


# Reference SQL (DuckDB): each such row, with the month's best line found again without it.
IMPLAUSIBLE_QUANTITIES_SQL = f"""
WITH sales AS ({CONFORM_SALES_SQL}),
usual AS (SELECT ID_LINHA, median(abs(QTD_VENDA)) AS typical_qty FROM sales WHERE QTD_VENDA <> 0 GROUP BY 1),
totals AS (SELECT LINHA, date_trunc('month', DATA_VENDA) AS m, sum(QTD_VENDA) AS total, count(*) AS n FROM sales GROUP BY 1, 2),
found AS (SELECT s.*, typical_qty, date_trunc('month', DATA_VENDA) AS m FROM sales s JOIN usual USING (ID_LINHA) WHERE abs(QTD_VENDA) > {TIMES} * typical_qty),
ranked AS (
    SELECT f.file_id, f.row_num, t.LINHA,
           row_number() OVER (PARTITION BY f.file_id, f.row_num ORDER BY total DESC, t.LINHA) AS place,
           row_number() OVER (PARTITION BY f.file_id, f.row_num ORDER BY t.LINHA = f.LINHA AND n = 1,
                              total - CASE WHEN t.LINHA = f.LINHA THEN f.QTD_VENDA ELSE 0 END DESC, t.LINHA) AS place_without
    FROM found f JOIN totals t USING (m)
)
SELECT f.file_id, f.row_num, ID_LINHA, f.LINHA, DATA_VENDA, QTD_VENDA, CAST(typical_qty AS DOUBLE) AS typical_qty, a.LINHA <> b.LINHA AS decides
FROM found f JOIN ranked a ON (a.file_id, a.row_num, a.place) = (f.file_id, f.row_num, 1)
JOIN ranked b ON (b.file_id, b.row_num, b.place_without) = (f.file_id, f.row_num, 1)
"""
