"""Give workbook rows the brand and line that the catalogues know them by.

The name decides, compared without case, accents and outer white space.  Only
where it is missing, unknown or shared by several entries does the code.
Rows for which neither leads to an entry are set aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sales_signals.functions.text import fold
from sales_signals.operators.conform import CLASSIFIED_ROWS_SQL, SALES_COLUMNS, in_scope_rows, typed_cells

#: Code and name column of each catalogue.
BRAND, LINE = ("ID_MARCA", "MARCA"), ("ID_LINHA", "LINHA")


def name_key(name: Column) -> Column:
    """A name without outer white space of any alphabet, accents and case."""
    return fold(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def with_entry(rows: DataFrame, catalogue: DataFrame, code: str, name: str) -> DataFrame:
    """``rows`` with ``<code>__entry``: code and name of the catalogue entry that fits, or null."""
    entries = catalogue.select(F.struct(code, name).alias("entry")).distinct()
    named = entries.groupBy(name_key(F.col(f"entry.{name}")).alias("key")).agg(F.min("entry").alias("by_name"), F.count("*").alias("fitting")).where("fitting = 1")
    coded = entries.select(F.col(f"entry.{code}").alias("code"), F.col("entry").alias("by_code"))
    found = rows.withColumn("row_key", name_key(F.col(name))).join(named, F.col("row_key") == F.col("key"), "left").join(coded, F.col(f"{code}__typed") == F.col("code"), "left")
    return found.withColumn(f"{code}__entry", F.coalesce("by_name", "by_code")).drop("row_key", "key", "by_name", "fitting", "code", "by_code")


def matched_rows(sheet_rows: DataFrame, workbook_files: DataFrame, brands: DataFrame, lines: DataFrame) -> DataFrame:
    """Rows in scope with a valid date and quantity, each with its brand and line entry."""
    rows = typed_cells(in_scope_rows(sheet_rows, workbook_files)).where("DATA_VENDA__typed is not null and QTD_VENDA__typed is not null")
    return with_entry(with_entry(rows, brands, *BRAND), lines, *LINE)


def repaired_sales(matched: DataFrame) -> DataFrame:
    """Typed sales rows with the entries' codes and names; ``repaired`` tells whether any of these had to change."""
    found = {column: F.col(f"{code}__entry.{column}") for code, name in (BRAND, LINE) for column in (code, name)}
    same = F.lit(True)
    for column, value in found.items():
        same = same & F.col(f"{column}__typed").eqNullSafe(value)
    values = found | {column: F.col(f"{column}__typed") for column in ("DATA_VENDA", "QTD_VENDA")}
    complete = matched.where(" and ".join(f"{code}__entry is not null" for code, _ in (BRAND, LINE)))
    return complete.select("file_id", "row_num", *[values[c].alias(c) for c in SALES_COLUMNS], (~same).alias("repaired"))


def unmatched_rows(matched: DataFrame) -> DataFrame:
    """Rows without a brand or a line: which of the two is missing, brand first, and the code and name as they were read."""
    missing = F.when(F.col("ID_MARCA__entry").isNull(), F.lit("MARCA")).when(F.col("ID_LINHA__entry").isNull(), F.lit("LINHA"))
    return matched.select("file_id", "row_num", missing.alias("missing"), *BRAND, *LINE).where("missing is not null")


def _entry_sql(table: str, code: str, name: str) -> str:
    key = lambda column: f"lower(strip_accents(regexp_replace({column}, '^\\s+|\\s+$', '', 'g')))"
    return f"""
    SELECT r.file_id, r.row_num, coalesce(n.entry, c.entry) AS entry
    FROM rows r
    LEFT JOIN (SELECT {key(name)} AS key, any_value({table}) AS entry FROM {table} GROUP BY 1 HAVING count(*) = 1) n ON n.key = {key('r.' + name)}
    LEFT JOIN (SELECT {code} AS code, {table} AS entry FROM {table}) c ON c.code = r.t_{code}
    """


# Reference SQL (DuckDB): rows with the brand and line of the catalogues.
REPAIR_SALES_ROWS_SQL = f"""
WITH rows AS (SELECT * FROM ({CLASSIFIED_ROWS_SQL}) c WHERE t_DATA_VENDA IS NOT NULL AND t_QTD_VENDA IS NOT NULL),
brands AS ({_entry_sql("brand_names", *BRAND)}), lines AS ({_entry_sql("line_names", *LINE)})
SELECT r.file_id, r.row_num, b.entry.ID_MARCA AS ID_MARCA, b.entry.MARCA AS MARCA, l.entry.ID_LINHA AS ID_LINHA, l.entry.LINHA AS LINHA,
       r.t_DATA_VENDA AS DATA_VENDA, r.t_QTD_VENDA AS QTD_VENDA,
       (r.t_ID_MARCA, r.t_MARCA, r.t_ID_LINHA, r.t_LINHA) IS DISTINCT FROM (b.entry.ID_MARCA, b.entry.MARCA, l.entry.ID_LINHA, l.entry.LINHA) AS repaired
FROM rows r JOIN brands b USING (file_id, row_num) JOIN lines l USING (file_id, row_num)
WHERE b.entry IS NOT NULL AND l.entry IS NOT NULL
"""
