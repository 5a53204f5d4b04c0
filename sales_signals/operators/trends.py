"""Time-based views of sales: shares, month-over-month, year-over-year,
rolling and year-to-date totals, pivots and per-day profiles.

Window functions here run over the marts (one row per line and month or
brand and year), never over raw sales rows, so a partition holds at most a
few hundred rows whatever the volume of sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sales_signals.functions.cells import month_text, year_text
from sales_signals.operators.conform import CONFORM_SALES_SQL
from sales_signals.operators.marts import (
    SALES_BY_BRAND_LINE_SQL,
    SALES_BY_LINE_MONTH_SQL,
    total_by,
    with_period,
)

MONTHS = [f"{m:02d}" for m in range(1, 13)]


def month_index(year: str = "ANO", month: str = "MES") -> F.Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    return F.col(year).cast("int") * 12 + F.col(month).cast("int") - 1


def line_share_of_month(line_month: DataFrame) -> DataFrame:
    month_total = F.sum("QTD_VENDA").over(Window.partitionBy("ANO", "MES")).cast("bigint")
    return line_month.withColumn("month_total", month_total).select(
        "LINHA", "ANO", "MES", "QTD_VENDA", "month_total",
        F.when(F.col("month_total") != 0, F.col("QTD_VENDA") / F.col("month_total")).cast("double").alias("share"),
    )


def line_month_over_month(line_month: DataFrame) -> DataFrame:
    cur = line_month.withColumn("idx", month_index())
    prev = cur.select("LINHA", (F.col("idx") + 1).alias("idx"), F.col("QTD_VENDA").alias("prev_qtd"))
    return cur.join(prev, ["LINHA", "idx"], "left").select(
        "LINHA", "ANO", "MES", "QTD_VENDA", "prev_qtd",
        (F.col("QTD_VENDA") - F.col("prev_qtd")).cast("bigint").alias("change"),
    )


def trend_alerts(line_month: DataFrame, drop_percent: int = 30) -> DataFrame:
    """Lines whose monthly sales stopped or fell sharply against the month before.

    A month is judged if the calendar month before it has a total above 0 and
    some line has sales in it or later; without a row of its own it counts as
    0.  Rule ``stopped``: 0 or less is left; ``drop``: at least
    ``drop_percent`` of the month before are gone.
    """
    months = line_month.withColumn("idx", month_index())
    latest = F.broadcast(months.agg(F.max("idx").alias("latest")))  # one row
    after = F.lead(F.struct("idx", "QTD_VENDA")).over(Window.partitionBy("LINHA").orderBy("idx"))
    total = F.when(F.col("after.idx") == F.col("idx") + 1, F.col("after.QTD_VENDA")).otherwise(F.lit(0).cast("bigint"))
    month = F.add_months(F.make_date(F.col("ANO").cast("int"), F.col("MES").cast("int"), F.lit(1)), 1)
    judged = months.withColumn("after", after).join(latest, F.col("idx") < F.col("latest")).where("QTD_VENDA > 0").select(
        "LINHA", year_text(month).alias("ANO"), month_text(month).alias("MES"), total.alias("QTD_VENDA"), F.col("QTD_VENDA").alias("prev_qtd")
    )
    wide = lambda name: F.col(name).cast("decimal(38, 0)")
    fallen = (wide("prev_qtd") - wide("QTD_VENDA")) * 100 >= wide("prev_qtd") * drop_percent
    rule = F.when(F.col("QTD_VENDA") <= 0, "stopped").when(fallen, "drop")
    return judged.select("LINHA", "ANO", "MES", rule.alias("rule"), "QTD_VENDA", "prev_qtd").where("rule is not null")


def brand_year_over_year(sales: DataFrame) -> DataFrame:
    yearly = total_by(with_period(sales).select("MARCA", "ANO", "QTD_VENDA"), ["MARCA", "ANO"])
    cur = yearly.withColumn("y", F.col("ANO").cast("int"))
    prev = cur.select("MARCA", (F.col("y") + 1).alias("y"), F.col("QTD_VENDA").alias("prev_year_qtd"))
    return cur.join(prev, ["MARCA", "y"], "left").select(
        "MARCA", "ANO", "QTD_VENDA", "prev_year_qtd",
        F.when(F.col("prev_year_qtd") != 0,
               (F.col("QTD_VENDA") - F.col("prev_year_qtd")) / F.col("prev_year_qtd")).cast("double").alias("growth"),
    )


def rolling_three_month_line(line_month: DataFrame) -> DataFrame:
    w = Window.partitionBy("LINHA").orderBy("idx").rangeBetween(-2, 0)
    return line_month.withColumn("idx", month_index()).select(
        "LINHA", "ANO", "MES",
        F.sum("QTD_VENDA").over(w).cast("bigint").alias("rolling_qtd"),
        F.count(F.lit(1)).over(w).cast("int").alias("months_present"),
    )


def line_year_to_date(line_month: DataFrame) -> DataFrame:
    w = Window.partitionBy("LINHA", "ANO").orderBy("MES").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return line_month.select(
        "LINHA", "ANO", "MES", "QTD_VENDA", F.sum("QTD_VENDA").over(w).cast("bigint").alias("ytd_qtd")
    )


def top_brands_per_line(brand_line: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` best-selling brands per line; the rank filter becomes a
    per-task group limit before the shuffle."""
    w = Window.partitionBy("LINHA").orderBy(F.col("QTD_VENDA").desc(), F.col("MARCA").asc())
    return (
        brand_line.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("LINHA", "rank", "MARCA", "QTD_VENDA")
    )


def line_month_pivot(line_month: DataFrame) -> DataFrame:
    """One row per line and year with twelve month columns."""
    wide = line_month.groupBy("LINHA", "ANO").pivot("MES", MONTHS).agg(F.sum("QTD_VENDA"))
    months = [F.col(m).cast("bigint").alias(f"m{m}") for m in MONTHS]
    total = sum((F.coalesce(F.col(m), F.lit(0)) for m in MONTHS), F.lit(0)).cast("bigint")
    return wide.select("LINHA", "ANO", *months, total.alias("year_total"))


def weekday_sales_profile(sales: DataFrame) -> DataFrame:
    """Average daily quantity per ISO weekday (1 = Monday) and line."""
    daily = total_by(sales.select("LINHA", "DATA_VENDA", "QTD_VENDA"), ["LINHA", "DATA_VENDA"])
    return (
        daily.withColumn("weekday", (F.weekday("DATA_VENDA") + 1).cast("int"))
        .groupBy("LINHA", "weekday")
        .agg(F.sum("QTD_VENDA").cast("bigint").alias("total_qtd"), F.count(F.lit(1)).alias("sale_days"))
        .withColumn("avg_per_day", (F.col("total_qtd") / F.col("sale_days")).cast("double"))
    )


def brand_activity_span(sales: DataFrame) -> DataFrame:
    monthly = total_by(
        sales.select("MARCA", F.date_format("DATA_VENDA", "yyyy-MM").alias("month"), "QTD_VENDA"),
        ["MARCA", "month"],
    )
    return monthly.groupBy("MARCA").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count(F.lit(1)).alias("active_months"),
        F.sum("QTD_VENDA").cast("bigint").alias("total_qtd"),
    )


def distinct_brands_per_line_month(sales: DataFrame) -> DataFrame:
    return with_period(sales).groupBy("LINHA", "ANO", "MES").agg(
        F.countDistinct("MARCA").alias("brands"),
        F.countDistinct("ID_MARCA").alias("brand_ids"),
    )


def daily_sales(sales: DataFrame) -> DataFrame:
    return sales.groupBy("DATA_VENDA").agg(
        F.sum("QTD_VENDA").cast("bigint").alias("QTD_VENDA"),
        F.count(F.lit(1)).alias("sale_rows"),
        F.countDistinct("MARCA").alias("brands"),
    )


# Quantity buckets: (label, inclusive upper bound); the last is open-ended.
QUANTITY_BUCKETS = [("<=0", 0), ("1", 1), ("2-5", 5), ("6-10", 10), ("11-50", 50), ("51-100", 100), ("101-1000", 1000)]


def quantity_bucket(col: F.Column) -> F.Column:
    expr = None
    for label, upper in QUANTITY_BUCKETS:
        expr = (F.when(col <= upper, F.lit(label)) if expr is None else expr.when(col <= upper, F.lit(label)))
    return expr.otherwise(F.lit(">1000"))


def quantity_histogram(sales: DataFrame) -> DataFrame:
    return (
        sales.withColumn("bucket", quantity_bucket(F.col("QTD_VENDA")))
        .groupBy("LINHA", "bucket")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("QTD_VENDA").cast("bigint").alias("qty"))
    )


_LM = SALES_BY_LINE_MONTH_SQL
_MI = "(CAST(ANO AS INTEGER) * 12 + CAST(MES AS INTEGER) - 1)"

# Reference SQL (DuckDB): each line's share of its month.
LINE_SHARE_OF_MONTH_SQL = f"""
WITH lm AS ({_LM})
SELECT LINHA, ANO, MES, QTD_VENDA,
       CAST(sum(QTD_VENDA) OVER (PARTITION BY ANO, MES) AS BIGINT) AS month_total,
       CASE WHEN sum(QTD_VENDA) OVER (PARTITION BY ANO, MES) = 0 THEN NULL
            ELSE CAST(QTD_VENDA AS DOUBLE) / sum(QTD_VENDA) OVER (PARTITION BY ANO, MES) END AS share
FROM lm
"""

# Reference SQL (DuckDB): change against the previous calendar month.
LINE_MONTH_OVER_MONTH_SQL = f"""
WITH lm AS (SELECT *, {_MI} AS mi FROM ({_LM}) x)
SELECT a.LINHA, a.ANO, a.MES, a.QTD_VENDA, b.QTD_VENDA AS prev_qtd, a.QTD_VENDA - b.QTD_VENDA AS change
FROM lm a LEFT JOIN lm b ON a.LINHA = b.LINHA AND b.mi = a.mi - 1
"""

# Reference SQL (DuckDB): brand totals against the previous year.
BRAND_YEAR_OVER_YEAR_SQL = f"""
WITH y AS (
    SELECT MARCA, strftime(DATA_VENDA, '%Y') AS ANO, CAST(sum(QTD_VENDA) AS BIGINT) AS QTD_VENDA
    FROM ({CONFORM_SALES_SQL}) s GROUP BY ALL
)
SELECT a.MARCA, a.ANO, a.QTD_VENDA, b.QTD_VENDA AS prev_year_qtd,
       CASE WHEN b.QTD_VENDA IS NULL OR b.QTD_VENDA = 0 THEN NULL
            ELSE CAST(a.QTD_VENDA - b.QTD_VENDA AS DOUBLE) / b.QTD_VENDA END AS growth
FROM y a LEFT JOIN y b ON a.MARCA = b.MARCA AND CAST(b.ANO AS INTEGER) = CAST(a.ANO AS INTEGER) - 1
"""

# Reference SQL (DuckDB): totals over the month and the two before it.
ROLLING_THREE_MONTH_LINE_SQL = f"""
WITH lm AS (SELECT *, {_MI} AS mi FROM ({_LM}) x)
SELECT a.LINHA, a.ANO, a.MES, CAST(sum(b.QTD_VENDA) AS BIGINT) AS rolling_qtd,
       CAST(count(*) AS INTEGER) AS months_present
FROM lm a JOIN lm b ON a.LINHA = b.LINHA AND b.mi BETWEEN a.mi - 2 AND a.mi
GROUP BY a.LINHA, a.ANO, a.MES
"""

# Reference SQL (DuckDB): running total within each year.
LINE_YEAR_TO_DATE_SQL = f"""
SELECT LINHA, ANO, MES, QTD_VENDA,
       CAST(sum(QTD_VENDA) OVER (PARTITION BY LINHA, ANO ORDER BY MES) AS BIGINT) AS ytd_qtd
FROM ({_LM}) lm
"""

# Reference SQL (DuckDB): five largest brands per line.
TOP_BRANDS_PER_LINE_SQL = f"""
SELECT LINHA, rank, MARCA, QTD_VENDA FROM (
    SELECT LINHA, MARCA, QTD_VENDA,
           CAST(row_number() OVER (PARTITION BY LINHA ORDER BY QTD_VENDA DESC, MARCA) AS INTEGER) AS rank
    FROM ({SALES_BY_BRAND_LINE_SQL}) bl
) WHERE rank <= 5
"""

# Reference SQL (DuckDB): per sale date.
DAILY_SALES_SQL = f"""
SELECT DATA_VENDA, CAST(sum(QTD_VENDA) AS BIGINT) AS QTD_VENDA, count(*) AS sale_rows,
       count(DISTINCT MARCA) AS brands
FROM ({CONFORM_SALES_SQL}) s GROUP BY DATA_VENDA
"""

# Reference SQL (DuckDB): distinct brand texts and codes per line and month.
DISTINCT_BRANDS_PER_LINE_MONTH_SQL = f"""
SELECT LINHA, strftime(DATA_VENDA, '%Y') AS ANO, strftime(DATA_VENDA, '%m') AS MES,
       count(DISTINCT MARCA) AS brands, count(DISTINCT ID_MARCA) AS brand_ids
FROM ({CONFORM_SALES_SQL}) s GROUP BY ALL
"""

# Reference SQL (DuckDB): first and last month and active months per brand.
BRAND_ACTIVITY_SPAN_SQL = f"""
SELECT MARCA, min(strftime(DATA_VENDA, '%Y-%m')) AS first_month, max(strftime(DATA_VENDA, '%Y-%m')) AS last_month,
       count(DISTINCT strftime(DATA_VENDA, '%Y-%m')) AS active_months, CAST(sum(QTD_VENDA) AS BIGINT) AS total_qtd
FROM ({CONFORM_SALES_SQL}) s GROUP BY MARCA
"""

# Reference SQL (DuckDB): sale-row quantities per line in fixed buckets.
QUANTITY_HISTOGRAM_SQL = f"""
SELECT LINHA,
       CASE WHEN QTD_VENDA <= 0 THEN '<=0' WHEN QTD_VENDA = 1 THEN '1' WHEN QTD_VENDA <= 5 THEN '2-5'
            WHEN QTD_VENDA <= 10 THEN '6-10' WHEN QTD_VENDA <= 50 THEN '11-50' WHEN QTD_VENDA <= 100 THEN '51-100'
            WHEN QTD_VENDA <= 1000 THEN '101-1000' ELSE '>1000' END AS bucket,
       count(*) AS rows, CAST(sum(QTD_VENDA) AS BIGINT) AS qty
FROM ({CONFORM_SALES_SQL}) s GROUP BY ALL
"""

# Reference SQL (DuckDB): average daily quantity per ISO weekday and line.
WEEKDAY_SALES_PROFILE_SQL = f"""
SELECT LINHA, CAST(isodow(DATA_VENDA) AS INTEGER) AS weekday, CAST(sum(QTD_VENDA) AS BIGINT) AS total_qtd,
       count(DISTINCT DATA_VENDA) AS sale_days,
       CAST(sum(QTD_VENDA) AS DOUBLE) / count(DISTINCT DATA_VENDA) AS avg_per_day
FROM ({CONFORM_SALES_SQL}) s GROUP BY ALL
"""
