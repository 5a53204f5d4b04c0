"""Conform raw workbook cells into typed sales rows.

A workbook row is *in scope* when it sits on the first sheet of a stored file
whose name follows the yearly pattern.  Rows that were read twice (same file
and row number) count once.  Each in-scope row either conforms (all six
required values valid) or is quarantined with the first column that failed,
so the two outputs partition the in-scope rows exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sales_signals.functions.cells import parse_integer, parse_sale_date

# Required columns of the raw sales table, in table order.
SALES_COLUMNS = ["ID_MARCA", "MARCA", "ID_LINHA", "LINHA", "DATA_VENDA", "QTD_VENDA"]
INTEGER_COLUMNS = ["ID_MARCA", "ID_LINHA", "QTD_VENDA"]
NAME_COLUMNS = ["MARCA", "LINHA"]
# File names of yearly sales workbooks; case-sensitive, anchored at the end only.
YEARLY_WORKBOOK = r"Base_[0-9]{4}\.xlsx$"


def first_sheets(workbook_files: DataFrame, pattern: str | None = YEARLY_WORKBOOK) -> DataFrame:
    """One row per file: its id, first sheet name and date system.

    With a ``pattern`` only files whose name matches it are kept.
    """
    files = workbook_files
    if pattern is not None:
        files = files.where(F.col("file_name").rlike(pattern))
    return files.select(
        "file_id",
        F.get(F.col("sheet_names"), 0).alias("first_sheet"),
        "date_system",
    )


def typed_cells(rows: DataFrame) -> DataFrame:
    """Add a typed value ``<col>__typed`` for each required column.

    ``rows`` must carry ``date_system`` beside the six raw text columns.
    """
    typed = {c: parse_integer(F.col(c)) for c in INTEGER_COLUMNS}
    typed.update({c: F.col(c) for c in NAME_COLUMNS})
    typed["DATA_VENDA"] = parse_sale_date(F.col("DATA_VENDA"), F.col("date_system"))
    return rows.withColumns({f"{c}__typed": typed[c] for c in SALES_COLUMNS})


def first_failed_column() -> Column:
    """Name of the first required column whose typed value is null."""
    return reduce(
        lambda acc, c: acc.when(F.col(f"{c}__typed").isNull(), F.lit(c)),
        SALES_COLUMNS[1:],
        F.when(F.col(f"{SALES_COLUMNS[0]}__typed").isNull(), F.lit(SALES_COLUMNS[0])),
    )


def in_scope_rows(
    sheet_rows: DataFrame,
    workbook_files: DataFrame,
    pattern: str | None = YEARLY_WORKBOOK,
) -> DataFrame:
    """First-sheet rows of matching files, one per (file_id, row_num).

    The file listing is small beside the cells, so the join is planned as a
    broadcast when adaptive execution measures it under the threshold, and as
    a shuffle join otherwise.  Copies are dropped after the join so the
    de-duplicating shuffle only moves in-scope rows.  Rows sharing file,
    sheet and row number are exact copies, so de-duplicating whole rows
    keeps one per (file_id, row_num); keyed on every column it plans as a
    hash aggregation that folds copies map-side, where keeping one row per
    key with string payloads would need a sort.  On a stream only the keys
    are remembered.
    """
    files = first_sheets(workbook_files, pattern)
    rows = sheet_rows.join(
        files,
        (sheet_rows["file_id"] == files["file_id"]) & (sheet_rows["sheet"] == files["first_sheet"]),
        "inner",
    ).select(sheet_rows["file_id"], "row_num", *SALES_COLUMNS, "date_system")
    return rows.dropDuplicates(["file_id", "row_num"]) if rows.isStreaming else rows.distinct()


def classified_rows(
    sheet_rows: DataFrame,
    workbook_files: DataFrame,
    pattern: str | None = YEARLY_WORKBOOK,
) -> DataFrame:
    """In-scope rows with raw text, typed values and ``failed_column``."""
    rows = typed_cells(in_scope_rows(sheet_rows, workbook_files, pattern))
    return rows.withColumn("failed_column", first_failed_column())


def conformed_from_classified(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("failed_column").isNull()).select(
        "file_id", "row_num", *[F.col(f"{c}__typed").alias(c) for c in SALES_COLUMNS]
    )


def failed_raw_value() -> Column:
    """Raw text of the column named by ``failed_column``."""
    return reduce(
        lambda acc, c: acc.when(F.col("failed_column") == c, F.col(c)),
        SALES_COLUMNS[1:],
        F.when(F.col("failed_column") == SALES_COLUMNS[0], F.col(SALES_COLUMNS[0])),
    )


def quarantined_from_classified(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("failed_column").isNotNull()).select(
        "file_id", "row_num", "failed_column", failed_raw_value().alias("raw_value")
    )


def conform_sales(sheet_rows: DataFrame, workbook_files: DataFrame) -> DataFrame:
    """Typed sales rows, keyed by (file_id, row_num); invalid rows left out."""
    return conformed_from_classified(classified_rows(sheet_rows, workbook_files))


def quarantine_bad_rows(sheet_rows: DataFrame, workbook_files: DataFrame) -> DataFrame:
    """In-scope rows that fail the typed schema, with the first failing column."""
    return quarantined_from_classified(classified_rows(sheet_rows, workbook_files))


def sales_violations(sheet_rows: DataFrame, workbook_files: DataFrame) -> DataFrame:
    """Null and invalid counts per required column, in one aggregation pass."""
    rows = typed_cells(in_scope_rows(sheet_rows, workbook_files))
    aggs = []
    for c in SALES_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        aggs.append(
            F.count_if(F.col(c).isNotNull() & F.col(f"{c}__typed").isNull()).alias(f"{c}__invalid")
        )
    counts = rows.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__null").alias("null_count"),
                    F.col(f"{c}__invalid").alias("invalid_count"),
                )
                for c in SALES_COLUMNS
            ]
        )
    )
    return counts.select(stacked.alias("v")).select("v.*")


def file_ingest_audit(sheet_rows: DataFrame, workbook_files: DataFrame) -> DataFrame:
    """What ingest sees in each stored file, whatever its name.

    Rows are first collapsed per (file, sheet, row number) so that copies are
    counted, then per file; both steps are partial aggregations, so only
    per-row and per-file summaries cross the network.
    """
    files = first_sheets(workbook_files, pattern=None)
    rows = sheet_rows.join(files, "file_id", "inner")
    rows = typed_cells(rows).withColumn("failed_column", first_failed_column())
    on_first = F.coalesce(F.col("sheet") == F.col("first_sheet"), F.lit(False))
    per_row = rows.groupBy("file_id", "sheet", "row_num").agg(
        F.first(on_first).alias("on_first"),
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("failed_column").isNull()).alias("valid"),
        F.max("DATA_VENDA__typed").alias("sale_date"),
    )
    per_file = per_row.groupBy("file_id").agg(
        F.count_if(F.col("on_first")).alias("first_sheet_rows"),
        F.sum(F.when(F.col("on_first"), F.col("copies") - 1)).alias("reread_copies"),
        F.sum(F.when(~F.col("on_first"), F.col("copies"))).alias("other_sheet_rows"),
        F.count_if(F.col("on_first") & F.col("valid")).alias("valid_rows"),
        F.count_if(F.col("on_first") & ~F.col("valid")).alias("rejected_rows"),
        F.min(F.when(F.col("on_first") & F.col("valid"), F.col("sale_date"))).alias("min_date"),
        F.max(F.when(F.col("on_first") & F.col("valid"), F.col("sale_date"))).alias("max_date"),
    )
    zero = F.lit(0).cast("bigint")
    return workbook_files.join(per_file, "file_id", "left").select(
        "file_id",
        "file_name",
        F.coalesce(F.col("file_name").rlike(YEARLY_WORKBOOK), F.lit(False)).alias("matches_pattern"),
        *[
            F.coalesce(F.col(c).cast("bigint"), zero).alias(c)
            for c in ["first_sheet_rows", "reread_copies", "other_sheet_rows", "valid_rows", "rejected_rows"]
        ],
        "min_date",
        "max_date",
    )


def _sql_integer(col: str) -> str:
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN regexp_matches({t}, '^-?[0-9]+(\\.0*)?$') "
        f"THEN TRY_CAST(regexp_extract({t}, '^(-?[0-9]+)', 1) AS BIGINT) END"
    )


# Reference SQL (DuckDB) for the in-scope rows with typed values and the
# first failing column; the queries below select from it.
CLASSIFIED_ROWS_SQL = f"""
WITH files AS (
    SELECT file_id, sheet_names[1] AS first_sheet, date_system
    FROM workbook_files
    WHERE regexp_matches(file_name, 'Base_[0-9]{{4}}\\.xlsx$')
), scoped AS (
    SELECT r.*, f.date_system,
           row_number() OVER (PARTITION BY r.file_id, r.row_num) AS copy_no
    FROM sheet_rows r JOIN files f ON r.file_id = f.file_id AND r.sheet = f.first_sheet
), typed AS (
    SELECT file_id, row_num, ID_MARCA, MARCA, ID_LINHA, LINHA, DATA_VENDA, QTD_VENDA,
           {_sql_integer('ID_MARCA')} AS t_ID_MARCA,
           MARCA AS t_MARCA,
           {_sql_integer('ID_LINHA')} AS t_ID_LINHA,
           LINHA AS t_LINHA,
           CASE
             WHEN regexp_matches(DATA_VENDA, '^[0-9]+(\\.[0-9]+)?$')
                  AND TRY_CAST(regexp_extract(DATA_VENDA, '^([0-9]+)', 1) AS INTEGER)
                      <= DATE '9999-12-31' - (CASE WHEN date_system = 1904 THEN DATE '1904-01-01' ELSE DATE '1899-12-30' END)
               THEN CAST((CASE WHEN date_system = 1904 THEN DATE '1904-01-01' ELSE DATE '1899-12-30' END)
                         + TRY_CAST(regexp_extract(DATA_VENDA, '^([0-9]+)', 1) AS INTEGER) AS DATE)
             WHEN regexp_matches(DATA_VENDA, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
               THEN CAST(try_strptime(DATA_VENDA, '%Y-%m-%d') AS DATE)
           END AS t_DATA_VENDA,
           {_sql_integer('QTD_VENDA')} AS t_QTD_VENDA
    FROM scoped WHERE copy_no = 1
)
SELECT *,
       CASE WHEN t_ID_MARCA IS NULL THEN 'ID_MARCA'
            WHEN t_MARCA IS NULL THEN 'MARCA'
            WHEN t_ID_LINHA IS NULL THEN 'ID_LINHA'
            WHEN t_LINHA IS NULL THEN 'LINHA'
            WHEN t_DATA_VENDA IS NULL THEN 'DATA_VENDA'
            WHEN t_QTD_VENDA IS NULL THEN 'QTD_VENDA'
       END AS failed_column
FROM typed
"""

# Reference SQL (DuckDB): typed sales rows with all six values valid.
CONFORM_SALES_SQL = f"""
SELECT file_id, row_num, t_ID_MARCA AS ID_MARCA, t_MARCA AS MARCA, t_ID_LINHA AS ID_LINHA,
       t_LINHA AS LINHA, t_DATA_VENDA AS DATA_VENDA, t_QTD_VENDA AS QTD_VENDA
FROM ({CLASSIFIED_ROWS_SQL}) c
WHERE failed_column IS NULL
"""

# Reference SQL (DuckDB): rejected in-scope rows with the first failing column.
QUARANTINE_BAD_ROWS_SQL = f"""
SELECT file_id, row_num, failed_column,
       CASE failed_column WHEN 'ID_MARCA' THEN ID_MARCA WHEN 'MARCA' THEN MARCA
            WHEN 'ID_LINHA' THEN ID_LINHA WHEN 'LINHA' THEN LINHA
            WHEN 'DATA_VENDA' THEN DATA_VENDA ELSE QTD_VENDA END AS raw_value
FROM ({CLASSIFIED_ROWS_SQL}) c
WHERE failed_column IS NOT NULL
"""

# Reference SQL (DuckDB): null and invalid counts per required column.
SALES_VIOLATIONS_SQL = f"""
WITH c AS ({CLASSIFIED_ROWS_SQL})
""" + "\nUNION ALL\n".join(
    f"SELECT '{col}' AS column_name, count(*) FILTER (WHERE {col} IS NULL) AS null_count, "
    f"count(*) FILTER (WHERE {col} IS NOT NULL AND t_{col} IS NULL) AS invalid_count FROM c"
    for col in SALES_COLUMNS
)
