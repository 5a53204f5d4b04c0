"""Next month's quantity per product line from the line-month mart.

The forecast is seasonal with a trend correction: the same month a year
earlier, scaled by how the last three months compare with the same three
months a year before.  Lines without that history fall back to the mean
of their last three months.  Each line's history is summarized with
conditional sums in one aggregation over the (small) mart.  The target is the
month after the latest one in which at least half as many lines sold as in the
busiest month, so a few sales with a wrong, late date do not move it.  It is
one row computed from the data and broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def month_index(year: F.Column, month: F.Column) -> F.Column:
    return year.cast("int") * 12 + month.cast("int") - 1


def line_sales_forecast(line_month: DataFrame) -> DataFrame:
    """One row per line that sold in the three months before the target month:
    that month, the forecast quantity and the method used."""
    mart = line_month.select("LINHA", month_index(F.col("ANO"), F.col("MES")).alias("m"), "QTD_VENDA")
    months = mart.groupBy("m").agg(F.countDistinct("LINHA").alias("lines"))
    busiest = months.agg(F.max("lines").alias("most"))
    target = months.join(F.broadcast(busiest), F.col("lines") * 2 >= F.col("most")).agg((F.max("m") + 1).alias("t"), F.lit(1).alias("one"))
    # ``target`` is a single row, so broadcasting it is bounded.
    rows = mart.withColumn("one", F.lit(1)).join(F.broadcast(target), "one")
    t, m, q = F.col("t"), F.col("m"), F.col("QTD_VENDA")
    hist = rows.groupBy("LINHA", "t").agg(
        F.sum(F.when(m == t - 12, q)).alias("last_year"),
        F.sum(F.when(m.between(t - 3, t - 1), q)).alias("recent"),
        F.count(F.when(m.between(t - 3, t - 1), q)).alias("recent_months"),
        F.sum(F.when(m.between(t - 15, t - 13), q)).alias("recent_last_year"),
    )
    seasonal = F.col("last_year") * F.col("recent") / F.col("recent_last_year")
    can_season = (
        F.col("last_year").isNotNull() & (F.col("recent_last_year") > 0) & F.col("recent").isNotNull()
    )
    mean_recent = F.col("recent") / F.col("recent_months")
    return hist.select(
        "LINHA",
        F.format_string("%04d", F.floor(F.col("t") / 12).cast("int")).alias("ANO"),
        F.format_string("%02d", (F.col("t") % 12 + 1).cast("int")).alias("MES"),
        F.round(F.when(can_season, seasonal).otherwise(mean_recent)).cast("bigint").alias("forecast_qty"),
        F.when(can_season, "seasonal_trend").when(F.col("recent_months") > 0, "recent_mean")
        .alias("method"),
    ).where(F.col("method").isNotNull())
