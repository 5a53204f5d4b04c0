"""SQL over the warehouse: a query names stored tables as ``LAYER.TABLE``."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from sales_signals.sources.warehouse import LAYERS, Warehouse

_LAYER = "|".join(LAYERS)
#: Texts and comments are left alone.  Of a table's name, each part or the whole may be quoted.
_NAMES = re.compile(
    rf"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|--[^\n]*|/\*.*?\*/|[{{}}]"""
    rf"""|(?<![\w.`])(?:`(?:{_LAYER})\.\w+`|(?:{_LAYER}|`(?:{_LAYER})`)\.(?:\w+|`\w+`))|`[^`]*`""",
    re.IGNORECASE | re.DOTALL,
)
_TABLE = re.compile(rf"(?:{_LAYER})\.\w+", re.IGNORECASE)


class UnknownTableError(LookupError):
    """The query names a table that is not stored."""


def query_tables(wh: Warehouse, statement: str, max_results: int | None = None) -> DataFrame:
    """The rows of a SQL query over the newest stored tables, at most ``max_results`` if given.

    Spark runs the query as it stands, each name leading to the table's
    current version; names ignore case as all names in Spark SQL do.
    """
    known = {name.upper(): name for name in wh.tables()}
    used: dict[str, DataFrame] = {}

    def given(found: re.Match) -> str:
        name = found[0].replace("`", "")
        if not _TABLE.fullmatch(name):
            return found[0].replace("{", "{{").replace("}", "}}")
        if name.upper() not in known:
            raise UnknownTableError(f"no table {name} is stored in {wh.root}")
        key = name.upper().replace(".", "_")
        used.setdefault(key, wh.read(known[name.upper()]))
        return f"{{{key}}}"

    text = _NAMES.sub(given, statement)
    rows = wh.spark.sql(text, **used) if used else wh.spark.sql(statement)
    return rows if max_results is None else rows.limit(max_results)
