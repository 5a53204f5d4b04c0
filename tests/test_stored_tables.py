"""SQL over stored tables, declared tables, and incremental loads against full ones."""

import datetime
import os

import pytest

from sales_signals import runs
from sales_signals.operators import marts
from sales_signals.plans import flow, incremental
from sales_signals.sources import tables
from sales_signals.sources.stored_sql import UnknownTableError, query_tables
from sales_signals.sources.warehouse import Warehouse
from tests.compare import multiset


def test_written_query(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    got = runs.query_stored_tables(spark, folder, str(tmp_path / "wh"))
    assert multiset(got.collect()) == multiset(runs.rows_equal_period_max(spark, folder).select("LINHA").collect())
    wh = Warehouse(spark, str(tmp_path / "wh"))
    joined = query_tables(wh, """
        SELECT b.ANO, '{RAW.BASE}' AS text, STANDARDIZED.TABELA_1.QTD_VENDA -- of RAW.NOTHING
        FROM `STANDARDIZED`.`TABELA_1` JOIN (SELECT DISTINCT ANO FROM `standardized.tabela_4`) b ON STANDARDIZED.TABELA_1.ANO = b.ANO
    """)
    assert joined.count() == wh.read("STANDARDIZED.TABELA_1").count() and joined.first().text == "{RAW.BASE}"
    assert query_tables(wh, "SELECT * FROM RAW.BASE", 3).count() == 3
    assert query_tables(wh, "SELECT '{' AS brace").first().brace == "{"


def test_replaced_and_unknown_tables(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    for rows in (3, 5):
        wh.write(spark.range(rows), "RAW.NUMBERS")
        assert query_tables(wh, "SELECT count(*) AS n FROM RAW.NUMBERS").first().n == rows
    with pytest.raises(UnknownTableError, match="RAW.LETTERS"):
        query_tables(wh, "SELECT * FROM RAW.NUMBERS, RAW.LETTERS")


def test_declared_tables(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    first = flow.set_up_tables(wh).collect()
    assert [tuple(r) for r in first][3:8] == [
        ("RAW.BASE", 4, "LINHA", "STRING", True, 0), ("RAW.BASE", 5, "DATA_VENDA", "DATE", True, 0), ("RAW.BASE", 6, "QTD_VENDA", "BIGINT", True, 0),
        ("CURATED.FINAL", 1, "NOME", "STRING", True, 0), ("CURATED.FINAL", 2, "TEXTO", "STRING", True, 0),
    ]
    wh.write(spark.createDataFrame([("a", "b")], "NOME string, TEXTO string"), flow.CURATED_FINAL, mode="append", schema=flow.FINAL_SCHEMA)
    version = wh.version(flow.CURATED_FINAL)
    again = flow.set_up_tables(wh).collect()
    assert [r.rows for r in again] == [0] * 6 + [1] * 2 and wh.version(flow.CURATED_FINAL) == version
    assert [tuple(r)[:5] for r in again] == [tuple(r)[:5] for r in first]


def stored_tables(wh):
    base = wh.read(flow.RAW_BASE).select(*flow.RAW_BASE_SCHEMA.names)
    return {name: multiset(df.collect()) for name, df in {"base": base, **flow.read_marts(wh)}.items()}


def test_incremental_equals_full_load(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    rows, files = tables.sheet_rows(spark, folder), tables.workbook_files(spark, folder)
    parts, whole = Warehouse(spark, str(tmp_path / "parts")), Warehouse(spark, str(tmp_path / "whole"))
    incremental.refresh_sales(parts, rows, files.where("file_id % 2 = 0"))
    before = {(r.LINHA, r.ANO, r.MES): r.QTD_VENDA for r in flow.read_marts(parts)["TABELA_4"].collect()}
    changes = incremental.refresh_sales(parts, rows, files).collect()
    incremental.refresh_sales(whole, rows, files)
    assert stored_tables(parts) == stored_tables(whole)
    after = {(r.LINHA, r.ANO, r.MES): r.QTD_VENDA for r in flow.read_marts(whole)["TABELA_4"].collect()}
    loaded = marts.sales_by_line_month(runs.conform_sales(spark, folder).where("file_id % 2 = 1")).collect()
    assert {(r.LINHA, r.ANO, r.MES): (r.old_qtd, r.QTD_VENDA) for r in changes} == {(k := (r.LINHA, r.ANO, r.MES)): (before.get(k), after[k]) for r in loaded}
    versions = {name: parts.version(name) for name in parts.tables()}
    assert incremental.refresh_sales(parts, rows, files).collect() == []
    assert {name: parts.version(name) for name in parts.tables()} == versions


def test_changed_emptied_and_repeated_loads(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    day = lambda n: datetime.datetime(2020, 1, n)
    files = lambda changed: spark.createDataFrame([(i, f"Base_201{i}.xlsx", day(2 if i in changed else 1), 1900, ["S"]) for i in (1, 2, 3)], "file_id long, file_name string, modified_at timestamp, date_system int, sheet_names array<string>")
    sheet = lambda sold: spark.createDataFrame([(i, "S", n, "1", "A", "1", "L", "2019-12-01", str(q)) for i, sales in sold.items() for n, q in enumerate(sales)], "file_id long, sheet string, row_num long, ID_MARCA string, MARCA string, ID_LINHA string, LINHA string, DATA_VENDA string, QTD_VENDA string")
    total = lambda: [r.QTD_VENDA for r in wh.read("STANDARDIZED.TABELA_1").collect()]
    incremental.refresh_sales(wh, sheet({1: [1], 2: [10, 20], 3: [100]}), files(()))
    untouched = {f for f in wh.read(flow.RAW_BASE).inputFiles() if "file_id=2" not in f}
    # A load that stops before it is recorded leaves its files due, and is repeated as a whole.
    write = Warehouse.write
    with monkeypatch.context() as stopping:
        stopping.setattr(Warehouse, "write", lambda self, df, name, *a, **k: 1 / 0 if name == incremental.LOADED_FILES else write(self, df, name, *a, **k))
        with pytest.raises(ZeroDivisionError):
            incremental.refresh_sales(wh, sheet({2: [30]}), files((2,)))
    changed = incremental.refresh_sales(wh, sheet({1: [5], 2: [40], 3: [7]}), files((2,))).collect()
    assert [(r.LINHA, r.ANO, r.MES, r.QTD_VENDA) for r in changed] == [("L", "2019", "12", 141)] and total() == [141]
    assert untouched < set(wh.read(flow.RAW_BASE).inputFiles())
    # Of two changed files one has no sales any more.
    assert [r.QTD_VENDA for r in incremental.refresh_sales(wh, sheet({1: [2], 2: [9], 3: []}), files((1, 2, 3))).collect()] == [42]
    assert total() == [42] and sorted(r.QTD_VENDA for r in wh.read(flow.RAW_BASE).collect()) == [2, 40]
