"""Read the first sheet of spreadsheet workbooks (.xlsx) that a table holds as bytes.

A workbook is a ZIP archive of XML parts.  Each is unpacked and parsed piece by
piece on the executor that holds it, and its rows leave in bounded batches, so
memory holds one workbook's packed bytes and its shared texts, never a whole
sheet.
"""

from __future__ import annotations

import re
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal, InvalidOperation
from io import BytesIO
from posixpath import join, normpath
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame

#: Rows sent to Spark at a time.
BATCH_ROWS = 10_000
#: What a damaged, encrypted or foreign file raises.
UNREADABLE = (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, EOFError, LookupError, ValueError, RuntimeError, NotImplementedError)
#: Whole numbers with more digits than this stay as they are written.
MOST_DIGITS = 40

_ESCAPED = re.compile("_x([0-9A-Fa-f]{4})_")
_CELL = pa.struct([("value", pa.string()), ("is_text", pa.bool_())])


def _name(element: ElementTree.Element) -> str:
    return element.tag.rpartition("}")[2]


def _attribute(element: ElementTree.Element, name: str) -> str | None:
    """An attribute by its name without the namespace."""
    return next((value for key, value in element.items() if key.rpartition("}")[2] == name), None)


def _text(element: ElementTree.Element) -> str:
    """Text of a cell or shared item: all its runs, without reading aids."""
    parts = []
    for child in element:
        if _name(child) == "t":
            parts.append(child.text or "")
        elif _name(child) == "r":
            parts.append(_text(child))
    return _ESCAPED.sub(lambda found: chr(int(found[1], 16)), "".join(parts))


def plain_number(text: str) -> str:
    """A number without an exponent, as in ``12`` for ``1.2E1``."""
    if text.isdigit():
        return text
    try:
        number = Decimal(text.strip())
    except InvalidOperation:
        return text
    return format(number, "f") if number.is_finite() and abs(number.adjusted()) < MOST_DIGITS else text


def _column_number(reference: str) -> int:
    """Number of a column from 0, given a cell's name such as ``AB12``."""
    number = 0
    for letter in reference.rstrip("0123456789"):
        number = 26 * number + ord(letter) - ord("A") + 1
    return number - 1


class Workbook:
    """An opened workbook; ``date_system`` is 1900 or 1904, the start of its day numbers."""

    def __init__(self, content: bytes):
        self.parts = zipfile.ZipFile(BytesIO(content))
        book = ElementTree.fromstring(self.parts.read("xl/workbook.xml"))
        settings = next((e for e in book if _name(e) == "workbookPr"), None)
        flag = settings is not None and _attribute(settings, "date1904")
        self.date_system = 1904 if flag in ("1", "true", "on") else 1900
        first = next(sheet for sheets in book if _name(sheets) == "sheets" for sheet in sheets)
        links = ElementTree.fromstring(self.parts.read("xl/_rels/workbook.xml.rels"))
        targets = {_attribute(link, "Id"): link for link in links}
        self.sheet = self._path(_attribute(targets[_attribute(first, "id")], "Target"))
        shared = [_attribute(link, "Target") for link in links if (_attribute(link, "Type") or "").endswith("/sharedStrings")]
        self.shared = list(self._shared(self._path(shared[0]))) if shared else []

    @staticmethod
    def _path(target: str) -> str:
        return normpath(join("/xl", target)).lstrip("/")

    def _shared(self, path: str) -> Iterator[str]:
        with self.parts.open(path) as part:
            for _, element in ElementTree.iterparse(part):
                if _name(element) == "si":
                    yield _text(element)
                    element.clear()

    def _cell(self, cell: ElementTree.Element) -> tuple[str, bool] | None:
        """Value and whether it is text; none for an empty cell."""
        kind, value = cell.get("t", "n"), None
        for child in cell:
            if _name(child) == "is":
                return _text(child), True
            if _name(child) == "v":
                value = child.text or ""
        if value is None:
            return None
        if kind == "s":
            return self.shared[int(value)], True
        if kind == "d":
            return value.partition("T")[0], False
        return (value, kind == "str") if kind != "n" else (plain_number(value), False)

    def rows(self) -> Iterator[tuple[int, dict[int, tuple[str, bool]]]]:
        """Rows of the first sheet that hold anything: the row's number and its cells by column."""
        number, sheet = 0, None
        with self.parts.open(self.sheet) as part:
            for event, element in ElementTree.iterparse(part, ("start", "end")):
                name = _name(element)
                if event == "start":
                    sheet = element if name == "sheetData" else sheet
                elif name == "row":
                    number = int(element.get("r", number + 1))
                    cells, column = {}, -1
                    for cell in element:
                        column = _column_number(cell.get("r")) if cell.get("r") else column + 1
                        found = self._cell(cell)
                        if found is not None:
                            cells[column] = found
                    if cells:
                        yield number, cells
                    sheet.clear()


def named_cells(content: bytes, columns: list[str]) -> Iterator[tuple[int, int, list[tuple[str, bool] | None]]]:
    """For each row after the first: its number, the date system, and the cells under the given names.

    The sheet's first row names its columns; of equal names the first counts.
    """
    book = Workbook(content)
    places: list[int | None] = [None] * len(columns)
    for number, cells in book.rows():
        if number == 1:
            names = {value: column for column, (value, _) in reversed(cells.items())}
            places = [names.get(column) for column in columns]
        else:
            yield number, book.date_system, [cells.get(place) for place in places]


def read_first_sheets(files: DataFrame, columns: list[str], id_column: str = "workbook_id") -> DataFrame:
    """Cells of the first sheet of every workbook, one row for each spreadsheet row below the header.

    ``files`` holds ``id_column`` (a whole number) and ``content``.  The result
    has that id, ``row_num``, ``date_system``, each of ``columns`` as a struct
    of ``value`` and ``is_text`` (null for an empty cell or a column that the
    sheet lacks), and ``error``.  A workbook that can't be read to its end has
    a row with the reason in ``error``; what was read before comes as well, so
    leave out workbooks with an error.

    Files are first dealt out evenly over tasks: a cell takes far longer to
    parse than its packed bytes to move, and many workbooks fit in one block.
    """
    names = [id_column, "row_num", "date_system", *columns, "error"]
    cell = "struct<value: string, is_text: boolean>"

    def batch(number: int, rows: list[tuple], error: str | None = None) -> pa.RecordBatch:
        count = len(rows) if error is None else 1
        row_nums, systems, cells = ([row[i] for row in rows] for i in range(3)) if error is None else ([None], [None], [[None] * len(columns)])
        values = [pa.array([c and {"value": c[0], "is_text": c[1]} for c in column], _CELL) for column in zip(*cells)]
        return pa.RecordBatch.from_arrays([
            pa.array([number] * count, pa.int64()), pa.array(row_nums, pa.int64()), pa.array(systems, pa.int32()), *values, pa.array([error] * count, pa.string()),
        ], names=names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files in batches:
            for number, content in zip(files.column(0).to_pylist(), files.column(1)):
                rows: list[tuple] = []
                try:
                    for row in named_cells(content.as_py() or b"", columns):
                        rows.append(row)
                        if len(rows) == BATCH_ROWS:
                            yield batch(number, rows)
                            rows = []
                except UNREADABLE as reason:
                    yield batch(number, [], f"{type(reason).__name__}: {reason}")
                    continue
                if rows:
                    yield batch(number, rows)

    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = f"{id_column} long, row_num long, date_system int, {', '.join(f'{column} {cell}' for column in columns)}, error string"
    return files.select(id_column, "content").repartition(tasks).mapInArrow(read, schema)
