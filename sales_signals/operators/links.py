"""Links on listing pages, and how they map to stored workbook files.

Anchors are found with JVM regular expressions: comments and script
elements are cut out first, in one pass, then each ``<a ...>`` start tag is split into
its attributes, so an ``href`` inside another attribute's quoted value or a
``data-href`` attribute is never taken for the link.  Character references
(``&amp;`` and the like) are decoded by a vectorized Python helper.
"""

from __future__ import annotations

import html
import re
from html.entities import html5

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from sales_signals.operators.conform import YEARLY_WORKBOOK

# Comments and script elements, whichever starts first; an unclosed one runs to the end of the page.
HIDDEN = r"(?is)<!--.*?(?:-->|\z)|<script\b[^>]*>.*?(?:</script\s*>|\z)"
# An anchor start tag: "<a" then attributes.  A quote only counts where a value begins.
# Possessive, so that a very long tag or an unclosed quote needs no backtracking.
ANCHOR_TAG = r"""(?i)<a(?=[\s/>])(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>][^\s>]*+|(?=>)))*+>"""
# One attribute: name, then optionally "=" and a double-, single- or unquoted value.
ATTRIBUTE = r"""([^\s<>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>][^\s>]*))?"""
# Up to the first path segment that a link has and the stored file's path lacks.
BLOB_SEGMENT = r"(?s)^(.*?)/blob/main(?=/|\z)"
DOWNLOAD_SUFFIX = "?raw=true"


# A character reference in an attribute: a number, or a name with all letters and digits that follow.
REFERENCE = re.compile(r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|([A-Za-z][A-Za-z0-9]*;?)(=?))")


def _decoded(found: re.Match) -> str:
    """What a reference stands for; a name without a semicolon before "=" is the query part of an address."""
    name, equals = found[1], found[2] or ""
    if name is None:
        return html.unescape(found[0])
    if name not in html5 or (equals and name[-1] != ";"):
        return found[0]
    return html5[name] + equals


@pandas_udf(StringType())
def _unescape(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else REFERENCE.sub(_decoded, v))


def _unquote(value: F.Column) -> F.Column:
    return F.regexp_replace(value, r"""(?s)^(["'])(.*)\1\z""", "$2")


def anchor_hrefs(html_col: F.Column) -> F.Column:
    """Array of the raw href values of the anchors of a page, in order;
    an anchor without href gives null."""
    body = F.regexp_replace(html_col, HIDDEN, "")
    tags = F.regexp_extract_all(body, F.lit(ANCHOR_TAG), 0)

    def href_of(tag: F.Column) -> F.Column:
        attrs = F.substr(tag, F.lit(3))
        names = F.regexp_extract_all(attrs, F.lit(ATTRIBUTE), 1)
        values = F.regexp_extract_all(attrs, F.lit(ATTRIBUTE), 2)
        # The first attribute named href (any case) wins, as in HTML.
        pos = F.array_position(F.transform(names, lambda n: F.lower(n)), "href")
        return F.when(pos > 0, _unquote(F.element_at(values, pos.cast("int"))))

    return F.transform(tags, href_of)


def extract_links(pages: DataFrame) -> DataFrame:
    """One row per anchor with an href, per page row, numbered in page order."""
    return _links(pages)


def _links(pages: DataFrame, *carried: F.Column) -> DataFrame:
    hrefs = pages.select("page_id", *carried, F.filter(anchor_hrefs(F.col("html")), lambda h: h.isNotNull()).alias("h"))
    kept = hrefs.columns[1:-1]
    rows = hrefs.select("page_id", *kept, F.posexplode("h").alias("pos", "raw"))
    decoded = F.when(F.col("raw").contains("&"), _unescape(F.col("raw"))).otherwise(F.col("raw"))
    return rows.select(
        "page_id", (F.col("pos") + 1).cast("int").alias("position"), decoded.alias("href"), *kept
    )


def site_root(url: F.Column) -> F.Column:
    """Scheme and host of an absolute URL, e.g. ``https://host``."""
    return F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)", 1)


def workbook_links(pages: DataFrame, pattern: str = YEARLY_WORKBOOK) -> DataFrame:
    """Links naming a yearly workbook, with file name and download address."""
    links = _links(pages, site_root(F.col("url")).alias("root")).where(F.col("href").rlike(pattern))
    return links.select(
        "page_id",
        "position",
        "href",
        F.substring_index("href", "/", -1).alias("file_name"),
        F.concat(F.col("root"), F.col("href"), F.lit(DOWNLOAD_SUFFIX)).alias("download_url"),
    )


def stored_path(href: F.Column) -> F.Column:
    """The href with its first ``/blob/main`` removed."""
    return F.regexp_replace(href, BLOB_SEGMENT, "$1")


def link_file_reconciliation(pages: DataFrame, workbook_files: DataFrame,
                             pattern: str = YEARLY_WORKBOOK) -> DataFrame:
    """Linked paths against stored workbook files: counts, presence, readability."""
    linked = (
        workbook_links(pages, pattern)
        .groupBy(stored_path(F.col("href")).alias("path"))
        .agg(F.count(F.lit(1)).alias("link_count"))
    )
    stored = (
        workbook_files.where(F.col("file_name").rlike(pattern))
        .groupBy("path")
        .agg(F.max(F.coalesce(F.size("sheet_names") > 0, F.lit(False))).alias("readable"))
        .withColumn("stored", F.lit(True))
    )
    both = linked.join(stored, "path", "full_outer")
    return both.select(
        "path",
        F.coalesce("link_count", F.lit(0)).cast("bigint").alias("link_count"),
        F.coalesce("stored", F.lit(False)).alias("stored"),
        "readable",
    )


def linked_files(pages: DataFrame, workbook_files: DataFrame,
                 pattern: str = YEARLY_WORKBOOK) -> DataFrame:
    """Every linked path once, with its stored file when there is one.

    Columns: path, file_id (null when not stored), readable (null when not
    stored), link_count.
    """
    recon = link_file_reconciliation(pages, workbook_files, pattern).where(F.col("link_count") > 0)
    files = workbook_files.select("path", "file_id")
    return recon.join(files, "path", "left").select("path", "file_id", "readable", "link_count")
