"""Replace, append and fail modes; failed writes leave the table as it was."""

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from sales_signals import runs
from sales_signals.plans.flow import RAW_BASE, RAW_BASE_SCHEMA
from sales_signals.sources.warehouse import TableExistsError, Warehouse

ROWS = [(1, "A", 2, "L", "2019-12-01", 5), (1, "A", 2, "L", "2019-12-01", 5), (3, "B", 4, "M", "2018-01-31", -1)]


def frame(spark, rows):
    return spark.createDataFrame(rows, "ID_MARCA long, MARCA string, ID_LINHA long, LINHA string, "
                                       "DATA_VENDA string, QTD_VENDA long").selectExpr(
        "ID_MARCA", "MARCA", "ID_LINHA", "LINHA", "CAST(DATA_VENDA AS DATE) AS DATA_VENDA", "QTD_VENDA")


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_modes(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.create_layers()
    df = frame(spark, ROWS)
    wh.write(df, RAW_BASE, schema=RAW_BASE_SCHEMA)
    wh.write(df, RAW_BASE, schema=RAW_BASE_SCHEMA)
    assert rows_of(wh.read(RAW_BASE)) == rows_of(df)
    wh.write(df, RAW_BASE, mode="append", schema=RAW_BASE_SCHEMA)
    assert len(wh.read(RAW_BASE).collect()) == 2 * len(ROWS)
    with pytest.raises(TableExistsError):
        wh.write(df, RAW_BASE, mode="fail", schema=RAW_BASE_SCHEMA)
    assert len(wh.read(RAW_BASE).collect()) == 2 * len(ROWS)


def test_null_fails_and_keeps_old_table(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    good = frame(spark, ROWS)
    wh.write(good, RAW_BASE, schema=RAW_BASE_SCHEMA)
    bad = frame(spark, ROWS + [(5, None, 6, "N", "2019-01-01", 1)])
    with pytest.raises((PySparkException, Py4JJavaError)):
        wh.write(bad, RAW_BASE, schema=RAW_BASE_SCHEMA)
    assert rows_of(wh.read(RAW_BASE)) == rows_of(good)
    with pytest.raises(ValueError):
        wh.write(good.drop("MARCA"), RAW_BASE, schema=RAW_BASE_SCHEMA)


def test_tags_mark_applied_batches(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.write(frame(spark, ROWS), RAW_BASE, tag="b0")
    assert wh.has_tag(RAW_BASE, "b0") and not wh.has_tag(RAW_BASE, "b1")
    wh.write(frame(spark, ROWS), RAW_BASE, mode="append", tag="b1")
    assert wh.has_tag(RAW_BASE, "b1")


@pytest.mark.parametrize(("mode", "times"), [("replace", 1), ("append", 2)])
def test_load_conforms_the_cells_once(spark, tmp_path, data_dir, monkeypatch, mode, times):
    folder, sources = f"{data_dir}/sf0.001", []
    write = Warehouse.write
    monkeypatch.setattr(Warehouse, "write", lambda wh, df, *args, **more: (sources.extend(df.inputFiles()), write(wh, df, *args, **more))[1])
    loaded = runs.load_table_replace(spark, folder, str(tmp_path), mode)
    assert sources and not any("sheet_rows" in name for name in sources)
    assert rows_of(loaded) == sorted(rows_of(runs.conform_sales(spark, folder).select(loaded.columns)) * times)
