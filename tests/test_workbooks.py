"""Workbooks written by the test, read back cell by cell, and loaded into the raw table."""

import datetime
import io
import os
import zipfile
from xml.sax.saxutils import escape

import pytest

from sales_signals.operators.conform import SALES_COLUMNS
from sales_signals.plans import workbook_load
from sales_signals.plans.flow import RAW_BASE, RAW_QUARANTINE, NoWorkbookError
from sales_signals.sources import workbooks
from sales_signals.sources.tables import read_table
from sales_signals.sources.warehouse import Warehouse

BOOK = '<workbook xmlns="urn:main" xmlns:r="urn:rel"><workbookPr {flag}/><sheets><sheet name="Sales" sheetId="2" r:id="rId2"/><sheet name="Totals" sheetId="1" r:id="rId1"/></sheets></workbook>'
LINKS = '<Relationships xmlns="urn:links"><Relationship Id="rId1" Type="x/worksheet" Target="worksheets/sheet1.xml"/><Relationship Id="rId2" Type="x/worksheet" Target="{target}"/><Relationship Id="rId3" Type="x/sharedStrings" Target="sharedStrings.xml"/></Relationships>'


def workbook(rows, flag="", target="worksheets/sheet2.xml"):
    """A made-up workbook; a cell is a number, a text, ('shared', text), ('raw', xml) or None for a gap."""
    shared, lines = [], []
    for number, cells in rows.items():
        line = ""
        for i, cell in enumerate(cells):
            place = f'r="{chr(ord("A") + i)}{number}"'
            if isinstance(cell, (int, float)):
                line += f"<c {place}><v>{cell}</v></c>"
            elif isinstance(cell, str):
                line += f'<c {place} t="inlineStr"><is><t xml:space="preserve">{escape(cell)}</t></is></c>'
            elif cell and cell[0] == "shared":
                shared.append(f"<si><r><t>{escape(cell[1][:2])}</t></r><r><t>{escape(cell[1][2:])}</t></r><rPh><t>aid</t></rPh></si>")
                line += f'<c {place} t="s"><v>{len(shared) - 1}</v></c>'
            elif cell:
                line += cell[1].format(place=place)
        lines.append(f'<row r="{number}">{line}</row>')
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as parts:
        parts.writestr("xl/worksheets/sheet1.xml", '<worksheet xmlns="urn:main"><sheetData><row r="1"><c r="A1"><v>1</v></c></row></sheetData></worksheet>')
        parts.writestr("xl/workbook.xml", BOOK.format(flag=flag))
        parts.writestr("xl/_rels/workbook.xml.rels", LINKS.format(target=target))
        parts.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="urn:main"><sheetData>{"".join(lines)}</sheetData></worksheet>')
        parts.writestr("xl/sharedStrings.xml", f'<sst xmlns="urn:main">{"".join(shared)}</sst>')
    return out.getvalue()


HEADER = ["LOJA", "QTD_VENDA", "MARCA", "ID_MARCA", "DATA_VENDA", ("shared", "LINHA"), "ID_LINHA"]
ROWS = {
    1: HEADER,
    2: [7, 12, "A & B ", 1, 43800.25, ("shared", "PELE_x0041_"), 2],
    3: [None, " 5.0 ", "á", ("raw", "<c {place}><v>1.2E1</v></c>"), "2019-12-02", "L", "3"],
    5: [None, 2.7, "A", 1, 43800, "L", 2],
    6: [None, 1, 99, 1, 43800, "L", 2],
    7: [None, 1, "A", 1, "2019-02-30", "L", 2],
    8: [None, 1, "A", 1, ("raw", '<c {place} t="e"><v>#N/A</v></c>'), "L", 2],
    9: ["only here"],
    10: [None, 1, "", 1, 43800, "L", 2],
}
DAY = datetime.date(2019, 12, 1)


def test_cells_and_rules(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workbooks, "BATCH_ROWS", 2)
    whole = workbook(ROWS)
    damaged = bytearray(workbook({1: HEADER} | {i: ROWS[2] for i in range(2, 60)}))
    damaged[damaged.rindex(b"xl/worksheets/sheet2.xml", 0, damaged.index(b"PK\x01\x02")) + 150] ^= 255
    files = [
        (1, "Base_2019.xlsx", whole), (2, "Old_Base_2018.xlsx", workbook({1: HEADER[1:], 2: [3, "B", 4, 1, "M", 5]}, 'date1904="1"', "/xl/worksheets/sheet2.xml")),
        (3, "Base_2017.xlsx", whole[:-40]), (4, "base_2019.xlsx", whole), (5, "~$Base_2019.xlsx", b"lock"), (6, "Base_2016.xlsx", None), (7, "Base_2015.xlsx", bytes(damaged)),
        (8, "Base_2014.xlsx", workbook({1: ["MARCA"], 2: ["A"]})), (9, "Base_2013.xlsx", workbook({})),
    ]
    wh = Warehouse(spark, str(tmp_path / "wh"))
    loaded = workbook_load.load_workbooks(wh, spark.createDataFrame(files, "workbook_id long, file_name string, content binary"))
    got = sorted(map(tuple, loaded.collect()))
    assert got == [
        (1, 2, 1, "A & B ", 2, "PELEA", DAY, 12), (1, 3, 12, "á", 3, "L", datetime.date(2019, 12, 2), 5), (1, 10, 1, "", 2, "L", DAY, 1),
        (2, 2, 4, "B", 5, "M", datetime.date(1904, 1, 2), 3),
    ]
    assert sorted(map(tuple, wh.read(RAW_BASE).collect())) == sorted(r[2:] for r in got)
    rejected = {(r.workbook_id, r.row_num): (r.failed_column, r.raw_value) for r in wh.read(RAW_QUARANTINE).collect()}
    assert rejected == {
        (1, 5): ("QTD_VENDA", "2.7"), (1, 6): ("MARCA", "99"), (1, 7): ("DATA_VENDA", "2019-02-30"), (1, 8): ("DATA_VENDA", "#N/A"),
        (1, 9): ("ID_MARCA", None), (8, 2): ("ID_MARCA", None),
    }
    assert {r.workbook_id for r in wh.read(workbook_load.RAW_UNREADABLE).collect()} == {3, 5, 6, 7}


def test_no_matching_file_keeps_the_table(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    files = lambda name: spark.createDataFrame([(1, name, workbook(ROWS))], "workbook_id long, file_name string, content binary")
    workbook_load.load_workbooks(wh, files("Base_2019.xlsx"))
    with pytest.raises(NoWorkbookError):
        workbook_load.load_workbooks(wh, files("Base_19.xlsx"))
    assert wh.read(RAW_BASE).count() == 3


def test_numbers_by_value():
    given = ["12", "1.2E1", "-3.0", "1E-2", "1E+999999999", "nan", "x"]
    assert [workbooks.plain_number(n) for n in given] == ["12", "12", "-3.0", "0.01", "1E+999999999", "nan", "x"]


def test_every_sheet_is_read_whole(spark, data_dir, tmp_path):
    """Numbers of rows against a plain count of row elements in the first sheet's part."""
    table = read_table(spark, os.path.join(data_dir, "sf0.01"), "raw_workbooks")
    cells = workbooks.read_first_sheets(table, SALES_COLUMNS)
    got = {r.workbook_id: r["count"] for r in cells.where("error is null").groupBy("workbook_id").count().collect()}
    for row in table.collect():
        try:
            book = workbooks.Workbook(row.content)
        except workbooks.UNREADABLE:
            assert row.workbook_id not in got
            continue
        assert got[row.workbook_id] == book.parts.read(book.sheet).count(b"<row ") - 1
