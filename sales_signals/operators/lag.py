"""Whether posts about a product line run ahead of its sales, and by how many days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sales_signals.operators.conform import CONFORM_SALES_SQL
from sales_signals.operators.social import MENTION_COUNTS_BY_LINE_DAY_SQL, mention_counts_by_line_day

FIRST_DAY, LAST_DAY, MOST_DAYS = "2019-11-01", "2019-12-31", 14


def mention_sales_lag(sales: DataFrame, posts: DataFrame, lines: DataFrame,
                      first: str = FIRST_DAY, last: str = LAST_DAY, most: int = MOST_DAYS) -> DataFrame:
    """Per line and ``lag``: the correlation of posts with the sales ``lag`` days later, and the line's ``best`` lag.

    Both series have every day of the period, with 0 where nothing was
    counted.  ``correlation`` is null when either is constant over the
    ``days`` compared.  Sums are taken as whole numbers, so equal series give
    equal results in any order of rows.
    """
    day = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("day")
    days = lines.select("LINHA").distinct().select("LINHA", day)
    sold = sales.where(F.col("DATA_VENDA").between(first, last)).groupBy("LINHA", F.col("DATA_VENDA").alias("day")).agg(F.sum("QTD_VENDA").alias("sold"))
    named = mention_counts_by_line_day(posts, lines).where(F.col("day").between(first, last)).select("LINHA", "day", F.col("posts").alias("named"))
    # One row for each line of the catalogue and day of the period: as small as the catalogue, however many sales there are.
    series = days.join(sold, ["LINHA", "day"], "left").join(named, ["LINHA", "day"], "left").groupBy("LINHA").agg(
        F.array_sort(F.collect_list(F.struct("day", F.coalesce("named", F.lit(0)).alias("named"), F.coalesce("sold", F.lit(0)).alias("sold")))).alias("days")
    )
    lagged = series.select("LINHA", "days", F.explode(F.sequence(F.lit(-most), F.lit(most))).alias("lag")).select(
        "LINHA", "lag", F.posexplode("days").alias("at", "now"), F.get("days", F.col("at") + F.col("lag")).alias("then")
    ).where("then is not null")
    x, y = F.col("now.named").cast("decimal(19, 0)"), F.col("then.sold").cast("decimal(19, 0)")
    sums = lagged.groupBy("LINHA", "lag").agg(
        F.count("*").alias("days"), *[F.sum(value).cast("double").alias(name) for name, value in (("x", x), ("y", y), ("xx", x * x), ("yy", y * y), ("xy", x * y))],
        F.min(x).alias("x0"), F.max(x).alias("x1"), F.min(y).alias("y0"), F.max(y).alias("y1"),
    )
    n = F.col("days")
    spread = F.sqrt(n * F.col("xx") - F.col("x") ** 2) * F.sqrt(n * F.col("yy") - F.col("y") ** 2)
    correlation = F.when((F.col("x0") < F.col("x1")) & (F.col("y0") < F.col("y1")), F.round((n * F.col("xy") - F.col("x") * F.col("y")) / spread, 6))
    order = Window.partitionBy("LINHA").orderBy(F.desc_nulls_last("correlation"), F.abs("lag"), F.desc("lag"))
    return sums.select("LINHA", "lag", n.cast("int").alias("days"), correlation.alias("correlation")).withColumn(
        "best", F.col("correlation").isNotNull() & (F.row_number().over(order) == 1)
    )


# Reference SQL (DuckDB): daily posts against daily sales at each lag.
MENTION_SALES_LAG_SQL = f"""
WITH days AS (
    SELECT LINHA, CAST(d AS DATE) AS day FROM (SELECT DISTINCT LINHA FROM line_names) l,
           generate_series(DATE '{FIRST_DAY}', DATE '{LAST_DAY}', INTERVAL 1 DAY) g(d)
), sold AS (
    SELECT LINHA, DATA_VENDA AS day, sum(QTD_VENDA) AS sold FROM ({CONFORM_SALES_SQL}) s GROUP BY ALL
), both_series AS (
    SELECT LINHA, day, coalesce(posts, 0) AS named, coalesce(sold, 0) AS sold
    FROM days LEFT JOIN ({MENTION_COUNTS_BY_LINE_DAY_SQL}) m USING (LINHA, day) LEFT JOIN sold USING (LINHA, day)
), lagged AS (
    SELECT a.LINHA, CAST(b.day - a.day AS INTEGER) AS lag, CAST(count(*) AS INTEGER) AS days,
           CASE WHEN min(a.named) < max(a.named) AND min(b.sold) < max(b.sold)
                THEN round(corr(CAST(a.named AS DOUBLE), CAST(b.sold AS DOUBLE)), 6) END AS correlation
    FROM both_series a JOIN both_series b ON a.LINHA = b.LINHA AND abs(b.day - a.day) <= {MOST_DAYS}
    GROUP BY ALL
)
SELECT *, correlation IS NOT NULL AND row_number() OVER (
           PARTITION BY LINHA ORDER BY correlation DESC NULLS LAST, abs(lag), lag DESC) = 1 AS best
FROM lagged
"""
