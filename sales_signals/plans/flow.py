"""The sales-to-mentions flow as three restartable stages.

1. ingest: listing pages -> linked workbook files -> conformed rows, stored
   as ``RAW.BASE`` (rejected rows in ``RAW.QUARANTINE``, linked paths that
   are missing or unreadable in ``RAW.MISSING_FILES``);
2. marts: ``RAW.BASE`` -> ``STANDARDIZED.TABELA_1`` to ``TABELA_4``;
3. curate: best line of the chosen month from ``TABELA_4`` -> its newest
   matching posts -> authors' handles, stored as ``CURATED.FINAL``.

Each stage replaces its tables atomically (see :mod:`warehouse`), and a run
records each finished stage under ``<warehouse>/_flows/<run_id>/``.  Running
again with the same run id skips finished stages and redoes the first
unfinished one, so a run stopped anywhere ends with the same tables as one
uninterrupted run.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from sales_signals.operators import conform, feed, links, marts, mentions, ranking
from sales_signals.plans.checkpoints import stored
from sales_signals.sources.warehouse import REQUIRED, Warehouse

RAW_BASE = "RAW.BASE"
RAW_QUARANTINE = "RAW.QUARANTINE"
RAW_MISSING_FILES = "RAW.MISSING_FILES"
CURATED_FINAL = "CURATED.FINAL"
MART_TABLES = {name: f"STANDARDIZED.{name}" for name in marts.MART_KEYS}
STAGES = ("ingest", "marts", "curate")

RAW_BASE_SCHEMA = StructType([
    StructField("ID_MARCA", LongType(), False),
    StructField("MARCA", StringType(), False),
    StructField("ID_LINHA", LongType(), False),
    StructField("LINHA", StringType(), False),
    StructField("DATA_VENDA", DateType(), False),
    StructField("QTD_VENDA", LongType(), False),
])
FINAL_SCHEMA = StructType([
    StructField("NOME", StringType(), False),
    StructField("TEXTO", StringType(), False),
])


def mart_schema(name: str) -> StructType:
    return StructType(
        [StructField(k, StringType(), False) for k in marts.MART_KEYS[name]]
        + [StructField("QTD_VENDA", LongType(), False)]
    )


class NoWorkbookError(RuntimeError):
    """No linked workbook file is stored and readable."""


class RejectedRowsError(RuntimeError):
    """Strict ingest found rows that fail the typed schema."""


class FlowStopped(RuntimeError):
    """Raised when a run is told to stop before a stage (used to rehearse restarts)."""


@dataclass
class IngestResult:
    version: int
    rejected_rows: int
    missing_paths: int


def ingest_to_raw(wh: Warehouse, pages: DataFrame, workbook_files: DataFrame,
                  sheet_rows: DataFrame, strict: bool = False) -> IngestResult:
    """Load the linked workbooks' first-sheet rows into ``RAW.BASE``.

    Each linked file is read once however often it is linked.  Rejected rows
    go to ``RAW.QUARANTINE`` with their failing column; in strict mode any
    rejected row stops the job before ``RAW.BASE`` is touched.
    """
    wh.create_layers()
    linked = links.linked_files(pages, workbook_files)
    wh.write(
        linked.where(~F.coalesce(F.col("readable"), F.lit(False))).select(
            "path", F.col("file_id").isNotNull().alias("stored"), "readable", "link_count"
        ),
        RAW_MISSING_FILES,
    )
    missing = wh.read(RAW_MISSING_FILES).count()
    readable = linked.where(F.col("readable")).select("file_id").distinct()
    if readable.limit(1).count() == 0:
        raise NoWorkbookError("no linked workbook file is stored and readable")
    files = workbook_files.join(readable, "file_id", "left_semi")
    classified = stored(conform.classified_rows(sheet_rows, files, pattern=None))  # read and conformed once
    wh.write(conform.quarantined_from_classified(classified), RAW_QUARANTINE)
    rejected = wh.read(RAW_QUARANTINE).count()
    if strict and rejected:
        raise RejectedRowsError(f"{rejected} workbook rows fail the typed schema")
    valid = conform.conformed_from_classified(classified).select(*conform.SALES_COLUMNS)
    version = wh.write(valid, RAW_BASE, schema=RAW_BASE_SCHEMA)
    return IngestResult(version, rejected, missing)


def set_up_tables(wh: Warehouse, declared: dict[str, StructType] | None = None) -> DataFrame:
    """Create declared tables that are missing, without rows, and describe all of them as stored.

    One row for each column: ``table_name``, ``position`` from 1,
    ``column_name``, ``data_type``, whether a value is ``required``, and the
    table's number of ``rows``.  Tables that exist keep their rows.
    """
    wh.create_layers()
    described = []
    for name, schema in (declared or {RAW_BASE: RAW_BASE_SCHEMA, CURATED_FINAL: FINAL_SCHEMA}).items():
        wh.create_table(name, schema)
        table = wh.read(name)
        columns = [
            F.struct(
                F.lit(name).alias("table_name"), F.lit(i).alias("position"), F.lit(column.name).alias("column_name"),
                F.lit(column.dataType.simpleString().upper()).alias("data_type"), F.lit(column.metadata.get(REQUIRED, False)).alias("required"),
            )
            for i, column in enumerate(table.schema, 1)
        ]
        described.append(table.agg(F.count("*").alias("rows")).select(F.explode(F.array(*columns)).alias("column"), "rows").select("column.*", "rows"))
    return reduce(DataFrame.unionByName, described)


def build_sales_marts(wh: Warehouse) -> dict[str, int] | None:
    """Replace the four marts from ``RAW.BASE``; None (and nothing touched)
    when ``RAW.BASE`` does not exist.

    The finest-grain aggregate is computed once and cached: it is bounded by
    brands x lines x months, not by the number of sales rows.
    """
    if not wh.exists(RAW_BASE):
        return None
    finest = marts.sales_by_brand_line_month(wh.read(RAW_BASE)).persist()
    try:
        return {
            name: wh.write(df, MART_TABLES[name], schema=mart_schema(name))
            for name, df in marts.build_marts(finest).items()
        }
    finally:
        finest.unpersist()


def read_marts(wh: Warehouse) -> dict[str, DataFrame]:
    return {name: wh.read(table) for name, table in MART_TABLES.items()}


def curate_mentions(wh: Warehouse, posts: DataFrame, users: DataFrame,
                    year: str = ranking.YEAR, month: str = ranking.MONTH) -> int | None:
    """Replace ``CURATED.FINAL`` with handle and text of the best line's
    newest matching posts; an empty month gives an empty typed table.
    None when ``TABELA_4`` does not exist.

    The best line is a single value, fetched to the driver so the posts are
    filtered without a join.
    """
    if not wh.exists(MART_TABLES["TABELA_4"]):
        return None
    best = ranking.best_selling_line(wh.read(MART_TABLES["TABELA_4"]), year, month).first()
    if best is None:
        final = wh.spark.createDataFrame([], FINAL_SCHEMA)
    else:
        matches = mentions.keyword_match_posts(mentions.company_feed(posts), best["LINHA"])
        recent = mentions.recent_mentions(matches)
        final = mentions.posts_with_authors(recent, users).select("NOME", "TEXTO")
    return wh.write(final, CURATED_FINAL, schema=FINAL_SCHEMA)


def _stage_marker(wh: Warehouse, run_id: str, stage: str) -> str:
    return f"{wh.root}/_flows/{run_id}/{stage}"


def run_flow(wh: Warehouse, pages: DataFrame, workbook_files: DataFrame, sheet_rows: DataFrame,
             posts: DataFrame, users: DataFrame, year: str = ranking.YEAR, month: str = ranking.MONTH,
             run_id: str | None = None, stop_before: str | None = None) -> str:
    """Run (or resume) the three stages; returns the run id.

    A stage is recorded as finished only after its tables are committed, so
    a stop inside a stage means that stage runs again on restart.
    """
    run_id = run_id or uuid.uuid4().hex
    fs, Path = wh._fs, wh._Path
    for stage in STAGES:
        marker = _stage_marker(wh, run_id, stage)
        if fs.exists(Path(marker)):
            continue
        if stage == stop_before:
            raise FlowStopped(f"stopped before stage {stage} of run {run_id}")
        if stage == "ingest":
            ingest_to_raw(wh, pages, workbook_files, sheet_rows)
        elif stage == "marts":
            build_sales_marts(wh)
        else:
            curate_mentions(wh, posts, users, year, month)
        fs.create(Path(marker), True).close()
    return run_id


def finished_stages(wh: Warehouse, run_id: str) -> list[str]:
    return [s for s in STAGES if wh._fs.exists(wh._Path(_stage_marker(wh, run_id, s)))]


def _sales_to_mentions_sql() -> str:
    best_line = f"SELECT LINHA FROM ({ranking.BEST_SELLING_LINE_SQL}) b"
    return f"""
    WITH recent AS (
        SELECT * FROM ({mentions.matches_sql(best_line)}) m
        ORDER BY created_at DESC, CAST(post_id AS DECIMAL(38,0)) DESC LIMIT {mentions.RECENT_LIMIT}
    )
    SELECT u.username AS NOME, r.text AS TEXTO
    FROM recent r JOIN ({feed.LATEST_USER_PROFILES_SQL}) u ON u.user_id = r.author_id
    WHERE u.username IS NOT NULL AND r.text IS NOT NULL
    """


# Reference SQL (DuckDB): CURATED.FINAL of the whole flow for 2019-12.
SALES_TO_MENTIONS_SQL = _sales_to_mentions_sql()
