"""Data-quality reports on workbook rows and sales against the catalogs.

Each report aggregates first (per code and name pair, per file and row) so
that joins and windows only see the small aggregated frames.  The brand and
line catalogs are fixed-size lookup tables and are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sales_signals.functions.cells import trimmed
from sales_signals.functions.text import fold
from sales_signals.operators.conform import CONFORM_SALES_SQL, SALES_COLUMNS, first_sheets

# (kind, code column, name column) of the two catalogs.
CATALOG_KINDS = [("brand", "ID_MARCA", "MARCA"), ("line", "ID_LINHA", "LINHA")]


def late_sales_rows(sales: DataFrame, workbook_files: DataFrame) -> DataFrame:
    """Per file, sales dated outside the year in the file's name."""
    files = workbook_files.select(
        "file_id", "file_name",
        F.regexp_extract("file_name", r"([0-9]{4})\.xlsx", 1).alias("file_year"),
    )
    per_file = (
        sales.join(files, "file_id")
        .where(F.year("DATA_VENDA").cast("string") != F.col("file_year"))
        .groupBy("file_id", "file_name")
        .agg(
            F.count(F.lit(1)).alias("late_rows"),
            F.sum("QTD_VENDA").cast("bigint").alias("late_qty"),
            F.min("DATA_VENDA").alias("earliest_date"),
        )
    )
    return per_file


def duplicate_workbook_rows(sheet_rows: DataFrame, workbook_files: DataFrame) -> DataFrame:
    """Rows read more than once, and equal sales on separate row numbers."""
    files = first_sheets(workbook_files, pattern=None)
    rows = sheet_rows.join(
        files,
        (sheet_rows["file_id"] == files["file_id"]) & (sheet_rows["sheet"] == files["first_sheet"]),
    ).select(sheet_rows["file_id"], "row_num", *SALES_COLUMNS)
    per_row = rows.groupBy("file_id", "row_num", *SALES_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    reread = per_row.groupBy("file_id").agg(
        F.count_if(F.col("copies") > 1).alias("reread_rows"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("extra_copies"),
    )
    # Grouping keys treat null as equal to null, as the report asks.
    equal = (
        per_row.groupBy("file_id", *SALES_COLUMNS)
        .agg(F.count(F.lit(1)).alias("row_numbers"))
        .groupBy("file_id")
        .agg(F.sum(F.when(F.col("row_numbers") > 1, F.col("row_numbers")).otherwise(0)).cast("bigint").alias("equal_value_rows"))
    )
    zero = F.lit(0).cast("bigint")
    return (
        reread.join(equal, "file_id", "full")
        .select(
            "file_id",
            F.coalesce("reread_rows", zero).alias("reread_rows"),
            F.coalesce("extra_copies", zero).alias("extra_copies"),
            F.coalesce("equal_value_rows", zero).alias("equal_value_rows"),
        )
        .where((F.col("reread_rows") > 0) | (F.col("extra_copies") > 0) | (F.col("equal_value_rows") > 0))
    )


def code_name_pairs(sales: DataFrame) -> DataFrame:
    """Rows per (kind, code, name) pair, for brands and lines together."""
    frames = [
        sales.groupBy(F.col(code).alias("id"), F.col(name).alias("name"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("kind", F.lit(kind))
        for kind, code, name in CATALOG_KINDS
    ]
    return frames[0].unionByName(frames[1]).select("kind", "id", "name", "rows")


def id_name_conflicts(sales: DataFrame) -> DataFrame:
    """Pairs whose code has several names or whose name has several codes."""
    pairs = code_name_pairs(sales)
    names_per_id = F.count(F.lit(1)).over(Window.partitionBy("kind", "id"))
    ids_per_name = F.count(F.lit(1)).over(Window.partitionBy("kind", "name"))
    return (
        pairs.withColumn("names_per_id", names_per_id)
        .withColumn("ids_per_name", ids_per_name)
        .where((F.col("names_per_id") > 1) | (F.col("ids_per_name") > 1))
        .select("kind", "id", "name", "rows")
    )


def _catalog(brands: DataFrame, lines: DataFrame) -> DataFrame:
    return F.broadcast(
        brands.select(F.lit("brand").alias("kind"), F.col("ID_MARCA").alias("id"), F.col("MARCA").alias("catalog_name"))
        .unionByName(
            lines.select(F.lit("line").alias("kind"), F.col("ID_LINHA").alias("id"), F.col("LINHA").alias("catalog_name"))
        )
    )


def unknown_catalog_ids(sales: DataFrame, brands: DataFrame, lines: DataFrame) -> DataFrame:
    """Codes in sales rows that the catalogs do not list."""
    per_code = [
        sales.groupBy(F.col(code).alias("id"))
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("QTD_VENDA").cast("bigint").alias("qty"))
        .withColumn("kind", F.lit(kind))
        for kind, code, _ in CATALOG_KINDS
    ]
    codes = per_code[0].unionByName(per_code[1])
    return codes.join(_catalog(brands, lines), ["kind", "id"], "left_anti").select("kind", "id", "rows", "qty")


def loose(col: F.Column) -> F.Column:
    """Name folded for a loose comparison: trimmed, unaccented, lower case."""
    return fold(trimmed(col))


def catalog_name_mismatch(sales: DataFrame, brands: DataFrame, lines: DataFrame) -> DataFrame:
    """Stored names against the catalog name of their code."""
    pairs = code_name_pairs(sales).join(_catalog(brands, lines), ["kind", "id"], "inner")
    status = (
        F.when(F.col("name") == F.col("catalog_name"), F.lit("exact"))
        .when(loose(F.col("name")) == loose(F.col("catalog_name")), F.lit("variant"))
        .otherwise(F.lit("different"))
    )
    return pairs.select("kind", "id", "name", status.alias("status"), "rows")


def brand_id_components(sales: DataFrame) -> DataFrame:
    """Clusters of brand codes linked through shared names.

    Each code's component is the smallest code reachable through any chain
    of code-name links; ``codes`` and ``names`` count the cluster's members.
    """
    from sales_signals.operators.graph import bipartite_components

    pairs = sales.select("ID_MARCA", "MARCA").distinct()
    labels = bipartite_components(pairs, "ID_MARCA", "MARCA")
    names = (
        pairs.join(labels, "ID_MARCA")
        .groupBy("component")
        .agg(F.countDistinct("MARCA").alias("names"), F.countDistinct("ID_MARCA").alias("codes"))
    )
    return labels.join(names, "component").select("ID_MARCA", "component", "codes", "names")


_SALES = CONFORM_SALES_SQL

# Reference SQL (DuckDB): per file, sales dated outside the file's year.
LATE_SALES_ROWS_SQL = f"""
SELECT s.file_id, f.file_name, count(*) AS late_rows, CAST(sum(QTD_VENDA) AS BIGINT) AS late_qty,
       min(DATA_VENDA) AS earliest_date
FROM ({_SALES}) s JOIN workbook_files f ON s.file_id = f.file_id
WHERE strftime(DATA_VENDA, '%Y') <> regexp_extract(f.file_name, '([0-9]{{4}})\\.xlsx$', 1)
GROUP BY s.file_id, f.file_name
"""

# Reference SQL (DuckDB): code/name pairs where the code or the name is ambiguous.
ID_NAME_CONFLICTS_SQL = f"""
WITH pairs AS (
    SELECT 'brand' AS kind, ID_MARCA AS id, MARCA AS name, count(*) AS rows FROM ({_SALES}) s GROUP BY ALL
    UNION ALL
    SELECT 'line', ID_LINHA, LINHA, count(*) FROM ({_SALES}) s GROUP BY ALL
)
SELECT kind, id, name, rows FROM (
    SELECT *, count(*) OVER (PARTITION BY kind, id) AS names_per_id,
              count(*) OVER (PARTITION BY kind, name) AS ids_per_name
    FROM pairs
) WHERE names_per_id > 1 OR ids_per_name > 1
"""

# Reference SQL (DuckDB): sales codes missing from the catalogs.
UNKNOWN_CATALOG_IDS_SQL = f"""
SELECT 'brand' AS kind, ID_MARCA AS id, count(*) AS rows, CAST(sum(QTD_VENDA) AS BIGINT) AS qty
FROM ({_SALES}) s WHERE ID_MARCA NOT IN (SELECT ID_MARCA FROM brand_names) GROUP BY ALL
UNION ALL
SELECT 'line', ID_LINHA, count(*), CAST(sum(QTD_VENDA) AS BIGINT)
FROM ({_SALES}) s WHERE ID_LINHA NOT IN (SELECT ID_LINHA FROM line_names) GROUP BY ALL
"""

# Reference SQL (DuckDB): stored names against catalog names.
CATALOG_NAME_MISMATCH_SQL = f"""
WITH pairs AS (
    SELECT 'brand' AS kind, s.ID_MARCA AS id, s.MARCA AS name, b.MARCA AS catalog_name
    FROM ({_SALES}) s JOIN brand_names b ON s.ID_MARCA = b.ID_MARCA
    UNION ALL
    SELECT 'line', s.ID_LINHA, s.LINHA, l.LINHA
    FROM ({_SALES}) s JOIN line_names l ON s.ID_LINHA = l.ID_LINHA
)
SELECT kind, id, name,
       CASE WHEN name = catalog_name THEN 'exact'
            WHEN strip_accents(lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')))
               = strip_accents(lower(regexp_replace(catalog_name, '^\\s+|\\s+$', '', 'g'))) THEN 'variant'
            ELSE 'different' END AS status,
       count(*) AS rows
FROM pairs GROUP BY ALL
"""
