"""The staged flow: a stopped run, restarted, ends like one clean run."""

import os

import pytest

from sales_signals.operators import conform
from sales_signals.plans import flow
from sales_signals.sources import tables
from sales_signals.sources.warehouse import Warehouse


def inputs(spark, folder):
    return dict(
        pages=tables.listing_pages(spark, folder),
        workbook_files=tables.workbook_files(spark, folder),
        sheet_rows=tables.sheet_rows(spark, folder),
        posts=tables.social_posts(spark, folder),
        users=tables.social_users(spark, folder),
    )


def snapshot(wh):
    names = [flow.RAW_BASE, *flow.MART_TABLES.values(), flow.CURATED_FINAL]
    return {n: sorted(tuple(r) for r in wh.read(n).collect()) for n in names}


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def clean(spark, folder, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("clean")))
    flow.run_flow(wh, **inputs(spark, folder))
    return snapshot(wh)


@pytest.mark.parametrize("stop_before", ["ingest", "marts", "curate"])
def test_restart_after_stop(spark, folder, clean, tmp_path, stop_before):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    with pytest.raises(flow.FlowStopped):
        flow.run_flow(wh, **inputs(spark, folder), run_id="r1", stop_before=stop_before)
    done = flow.finished_stages(wh, "r1")
    assert done == list(flow.STAGES[: flow.STAGES.index(stop_before)])
    flow.run_flow(wh, **inputs(spark, folder), run_id="r1")
    assert snapshot(wh) == clean
    flow.run_flow(wh, **inputs(spark, folder))
    assert snapshot(wh) == clean


def test_raw_base_equals_conformed_rows(spark, folder, clean):
    conformed = conform.conform_sales(tables.sheet_rows(spark, folder), tables.workbook_files(spark, folder))
    assert clean[flow.RAW_BASE] == sorted(tuple(r) for r in conformed.select(*conform.SALES_COLUMNS).collect())


def test_marts_skip_without_raw_and_strict_ingest(spark, folder, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    assert flow.build_sales_marts(wh) is None
    assert not wh.exists(flow.MART_TABLES["TABELA_1"])
    i = inputs(spark, folder)
    flow.ingest_to_raw(wh, i["pages"], i["workbook_files"], i["sheet_rows"])
    before = sorted(tuple(r) for r in wh.read(flow.RAW_BASE).collect())
    with pytest.raises(flow.RejectedRowsError):
        flow.ingest_to_raw(wh, i["pages"], i["workbook_files"], i["sheet_rows"], strict=True)
    assert sorted(tuple(r) for r in wh.read(flow.RAW_BASE).collect()) == before
    missing = {r.path for r in wh.read(flow.RAW_MISSING_FILES).collect()}
    assert all("Base_" in p for p in missing) and missing


def test_no_readable_workbook_fails(spark, folder, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    i = inputs(spark, folder)
    unreadable = i["workbook_files"].selectExpr("*").drop("sheet_names").selectExpr(
        "*", "CAST(NULL AS ARRAY<STRING>) AS sheet_names")
    with pytest.raises(flow.NoWorkbookError):
        flow.ingest_to_raw(wh, i["pages"], unreadable, i["sheet_rows"])
