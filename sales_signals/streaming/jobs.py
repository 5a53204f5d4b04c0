"""Structured Streaming versions of the ingest, mart, mention and profile jobs.

Sources are folders of Parquet files read with ``readStream`` (new files
are picked up as they land); static tables (file listing, catalogs) are
joined stream-static.  Progress lives in each query's checkpoint folder, so
a restarted query resumes where it stopped:

* append-only outputs use the Parquet file sink, whose commit log makes
  every batch land exactly once;
* tables that are updated in place are written per batch through
  ``foreachBatch`` into the warehouse; either the batch id is recorded in the
  commit marker, so a replayed batch is recognized and skipped, or the merge
  gives the same result when repeated.

Duplicates arriving in different batches are removed with streaming
``dropDuplicates`` (state in the checkpoint; the RocksDB state store keeps
it off the JVM heap at scale).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from sales_signals.functions.timecols import utc_date, utc_hour_start
from sales_signals.operators import conform, marts, trends
from sales_signals.operators.mentions import LANGUAGE, match_lines, post_words, search_terms
from sales_signals.plans.checkpoints import stored
from sales_signals.plans.flow import MART_TABLES, RAW_BASE, RAW_BASE_SCHEMA, RAW_QUARANTINE, mart_schema
from sales_signals.plans.upsert import upsert, upsert_profiles
from sales_signals.sources.warehouse import Warehouse, conform_to_schema

MENTIONS_HOURLY = "CURATED.MENTIONS_HOURLY"
POST_ARCHIVE = "RAW.POST_ARCHIVE"
TREND_ALERTS = "CURATED.TREND_ALERTS"
# Quantities above this on one sale row raise an alert.
LARGE_QUANTITY = 10_000

HOURLY_SCHEMA = StructType([
    StructField("LINHA", StringType(), False),
    StructField("window_start", TimestampType(), False),
    StructField("posts", LongType(), False),
])


def stream_source_path(spark: SparkSession, path: str) -> str:
    """File stream sources take folders or glob patterns; a single file is
    named through a glob that matches only itself."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(jvm_path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder (or file) read as a stream, with the schema of the
    files already there."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(spark, path))


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# -- workbook rows ---------------------------------------------------------

def conform_sheet_rows_stream(rows: DataFrame, workbook_files: DataFrame, wh: Warehouse,
                              checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Conform streamed workbook rows and append the valid ones to ``RAW.BASE``.

    Rejected rows are appended to ``RAW.QUARANTINE`` with their failing
    column; a copy of a (file_id, row_num) seen in an earlier batch is
    dropped.
    """
    classified = conform.classified_rows(rows, workbook_files)

    def append(batch: DataFrame, batch_id: int) -> None:
        tag = f"conform-{batch_id}"
        batch = stored(batch)  # its rows are taken from the stream once
        if not wh.has_tag(RAW_QUARANTINE, tag):
            wh.write(conform.quarantined_from_classified(batch), RAW_QUARANTINE, mode="append", tag=tag)
        if not wh.has_tag(RAW_BASE, tag):
            valid = conform_to_schema(conform.conformed_from_classified(batch), RAW_BASE_SCHEMA, "file_id", "row_num")
            wh.write(valid, RAW_BASE, mode="append", tag=tag)

    wh.create_layers()
    return _run(classified.writeStream.outputMode("append").foreachBatch(append), checkpoint, available_now)


def read_conformed(wh: Warehouse) -> DataFrame:
    """Rows that :func:`conform_sheet_rows_stream` appended, with their file and row number."""
    return wh.read(RAW_BASE).where("file_id is not null").select("file_id", "row_num", *conform.SALES_COLUMNS)


def trend_alerts_stream(rows: DataFrame, workbook_files: DataFrame, wh: Warehouse, checkpoint: str,
                        drop_percent: int = 30, available_now: bool = False) -> StreamingQuery:
    """Keep ``CURATED.TREND_ALERTS`` current as workbook rows stream in.

    Each batch judges the running totals anew, so an alert that later rows
    undo is withdrawn.
    """
    sales = conform.conformed_from_classified(conform.classified_rows(rows, workbook_files))
    totals = marts.sales_by_line_month(sales)

    def judge(batch: DataFrame, batch_id: int) -> None:
        wh.write(trends.trend_alerts(stored(batch), drop_percent), TREND_ALERTS)

    wh.create_layers()
    return _run(totals.writeStream.outputMode("complete").foreachBatch(judge), checkpoint, available_now)


def line_month_totals_stream(rows: DataFrame, workbook_files: DataFrame, wh: Warehouse,
                             checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep ``STANDARDIZED.TABELA_4`` current as workbook rows stream in.

    The running totals are streaming state (one row per line and month);
    each batch replaces the stored mart with the complete, small result.
    """
    sales = conform.conformed_from_classified(conform.classified_rows(rows, workbook_files))
    totals = marts.sales_by_line_month(sales)
    table = MART_TABLES["TABELA_4"]

    def store(batch: DataFrame, batch_id: int) -> None:
        if not wh.has_tag(table, f"b{batch_id}"):
            wh.write(batch, table, schema=mart_schema("TABELA_4"), tag=f"b{batch_id}")

    wh.create_layers()
    return _run(totals.writeStream.outputMode("complete").foreachBatch(store), checkpoint, available_now)


# -- post feed -------------------------------------------------------------

def mention_counts_hourly_stream(posts: DataFrame, lines: DataFrame, wh: Warehouse,
                                 checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Hourly matching-post counts per line, every post counted however late.

    Post ids are de-duplicated in state, matching is stateless, and the
    windows updated by a batch are merged into the stored table by key.
    """
    unique = posts.where((F.col("lang") == LANGUAGE) & F.col("text").isNotNull()).dropDuplicates(["post_id"])
    matched = match_lines(unique, search_terms(lines))
    counts = matched.groupBy("LINHA", utc_hour_start(F.col("created_at")).alias("window_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("posts")
    )

    def merge(updated: DataFrame, batch_id: int) -> None:
        tag = f"b{batch_id}"
        if wh.has_tag(MENTIONS_HOURLY, tag):
            return
        if wh.exists(MENTIONS_HOURLY):
            kept = wh.read(MENTIONS_HOURLY).join(updated.select("LINHA", "window_start"),
                                                  ["LINHA", "window_start"], "left_anti")
            updated = kept.unionByName(updated)
        wh.write(updated, MENTIONS_HOURLY, schema=HOURLY_SCHEMA, tag=tag)

    wh.create_layers()
    return _run(counts.writeStream.outputMode("update").foreachBatch(merge), checkpoint, available_now)


def mention_counts_watermarked_stream(posts: DataFrame, lines: DataFrame, output: str, checkpoint: str,
                                      lateness: str = "1 day", available_now: bool = False) -> StreamingQuery:
    """Hourly counts per line that are final: a window is written once the
    watermark (latest creation time seen minus ``lateness``) passes its
    end, and posts arriving later than that are dropped.  State stays
    bounded by the lateness."""
    unique = posts.withWatermark("created_at", lateness).dropDuplicatesWithinWatermark(["post_id"])
    matched = match_lines(unique, search_terms(lines))
    counts = matched.groupBy("LINHA", F.window("created_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).cast("bigint").alias("posts")
    ).select("LINHA", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "posts")
    writer = counts.writeStream.format("parquet").outputMode("append").option("path", output)
    return _run(writer, checkpoint, available_now)


def archive_posts_stream(posts: DataFrame, wh: Warehouse, checkpoint: str,
                         available_now: bool = False) -> StreamingQuery:
    """Archive the feed by creation day, one row per post id with its smallest observed_at.

    A batch rewrites only the days of its posts, so nothing is remembered
    between batches.
    """
    def one_per_post(rows: DataFrame) -> DataFrame:
        kept = rows.groupBy("post_id").agg(F.min_by(F.struct("author_id", "text", "lang", "created_at", "first_seen", "day"), "first_seen").alias("p"))
        return kept.select("post_id", "p.*")

    def archive(batch: DataFrame, batch_id: int) -> None:
        upsert(wh, POST_ARCHIVE, batch, "day", one_per_post)

    wh.create_layers()
    rows = posts.select("post_id", "author_id", "text", "lang", "created_at", F.col("observed_at").alias("first_seen"), utc_date(F.col("created_at")).alias("day"))
    return _run(rows.writeStream.foreachBatch(archive), checkpoint, available_now)


# -- user observations -----------------------------------------------------

def profile_upsert_stream(users: DataFrame, wh: Warehouse, checkpoint: str,
                          available_now: bool = False) -> StreamingQuery:
    """Merge each batch of user observations into ``CURATED.PROFILES``.

    The merge keeps the newest observation's name and handle and widens
    first/last seen; it is idempotent, so a replayed batch changes nothing.
    """
    wh.create_layers()
    return _run(users.writeStream.foreachBatch(lambda batch, batch_id: upsert_profiles(wh, batch)), checkpoint, available_now)


# -- alerts ----------------------------------------------------------------

ALERT_COLUMNS = ["source", "rule", "key", "event_time", "detail"]


def rules_alerts_stream(rows: DataFrame, workbook_files: DataFrame, posts: DataFrame,
                        brand_names: DataFrame, line_names: DataFrame, output: str, checkpoint: str,
                        available_now: bool = False, large_quantity: int = LARGE_QUANTITY) -> StreamingQuery:
    """Alerts for streamed sales and mentions that break business rules.

    Sales: rejected rows, returns (negative quantity), unusually large
    quantities, and codes missing from the catalogs.  Mentions: company
    posts without an author, and posts observed before they were created.
    Each input row is considered once (copies are dropped in state), and
    the alert log is appended exactly once per batch.
    """
    classified = conform.classified_rows(rows, workbook_files)
    brands = brand_names.select("ID_MARCA", F.lit(True).alias("brand_known"))
    lines = line_names.select("ID_LINHA", F.lit(True).alias("line_known"))
    # Stream-static left joins against the fixed-size catalogs.
    checked = (
        classified.withColumns({"ID_MARCA_k": F.col("ID_MARCA__typed"), "ID_LINHA_k": F.col("ID_LINHA__typed")})
        .join(brands.withColumnRenamed("ID_MARCA", "ID_MARCA_k"), "ID_MARCA_k", "left")
        .join(lines.withColumnRenamed("ID_LINHA", "ID_LINHA_k"), "ID_LINHA_k", "left")
    )
    valid = F.col("failed_column").isNull()
    qty = F.col("QTD_VENDA__typed")

    def alert(cond, rule, detail):
        return F.when(cond, F.struct(F.lit(rule).alias("rule"), detail.cast("string").alias("detail")))

    sale_rules = F.array(
        alert(~valid, "rejected_row", F.col("failed_column")),
        alert(valid & (qty < 0), "negative_quantity", qty),
        alert(valid & (qty > large_quantity), "large_quantity", qty),
        alert(valid & F.col("brand_known").isNull(), "unknown_brand", F.col("ID_MARCA_k")),
        alert(valid & F.col("line_known").isNull(), "unknown_line", F.col("ID_LINHA_k")),
    )
    sale_alerts = checked.select(
        F.concat_ws(":", F.col("file_id").cast("string"), F.col("row_num").cast("string")).alias("key"),
        F.col("DATA_VENDA__typed").cast("timestamp").alias("event_time"),
        F.explode(F.filter(sale_rules, lambda a: a.isNotNull())).alias("a"),
    ).select(F.lit("sales").alias("source"), "a.rule", "key", "event_time", "a.detail")

    company = post_words(posts).dropDuplicates(["post_id"])
    post_rules = F.array(
        alert(F.col("author_id").isNull(), "null_author", F.lit(None)),
        alert(F.col("observed_at") < F.col("created_at"), "observed_before_created", F.col("observed_at")),
    )
    post_alerts = company.select(
        F.col("post_id").alias("key"),
        F.col("created_at").alias("event_time"),
        F.explode(F.filter(post_rules, lambda a: a.isNotNull())).alias("a"),
    ).select(F.lit("mentions").alias("source"), "a.rule", "key", "event_time", "a.detail")
    alerts = sale_alerts.unionByName(post_alerts)
    writer = alerts.writeStream.format("parquet").outputMode("append").option("path", output)
    return _run(writer, checkpoint, available_now)
