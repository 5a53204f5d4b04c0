"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_GAP = "[\\x20\\x09-\\x0D]+"


def words(text: Column) -> Column:
    """The words of a text, unchanged and in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def word_hashes(text: Column) -> Column:
    """A 64-bit hash of every word of a text, in order."""
    return F.transform(words(text), lambda w: F.xxhash64(w))


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often lambdas in ``body`` use it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
