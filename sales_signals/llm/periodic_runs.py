"""Find passages that repeat themselves over and over, and keep each such passage once.

A run is a stretch of consecutive words in which words a period apart are
equal, the period being the smallest such, and which no neighbouring word
extends.  Runs of at least ``LEAST_WORDS`` words and ``LEAST_TIMES`` periods
count: a sentence pasted ten times, a menu, a looping generator.

For every period, places on a grid are set against those one period later.
The grid is so wide that each run that counts holds one of its places, and all
grids together have few places, since they thin out as periods grow.  Where
the two words agree, the common prefix and the common suffix of both places
give the whole run (see :mod:`common_prefix`).  Many documents are searched at
once, end to end in one sequence, with a word between them that occurs once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_signals.llm.common_prefix import CommonPrefixes
from sales_signals.llm.frames import unused_name
from sales_signals.llm.token_ids import text_blocks

LEAST_WORDS, LEAST_TIMES = 24, 3
#: Bytes of text searched at once, unless one text is longer, and grid places looked at in one go.
BLOCK_BYTES, GRID_PLACES = 1 << 22, 1 << 20

_RESULT = pa.struct([
    ("n_words", pa.int64()),
    ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
    ("text", pa.string()),
])


def _grids(starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places to look at and the period to look for there, some at a time."""
    long = np.flatnonzero(sizes >= LEAST_WORDS)
    periods = sizes[long] // LEAST_TIMES
    doc = np.repeat(long, periods)
    period = np.arange(len(doc)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    # A run has at least so many places whose word one period later still belongs to it.
    width = np.maximum(LEAST_WORDS - period, (LEAST_TIMES - 1) * period)
    places = (sizes[doc] - period - 1) // width + 1
    ends = np.cumsum(places)
    at = 0
    while at < len(doc):
        end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + GRID_PLACES, "right")))
        part = slice(at, end)
        row = np.repeat(np.arange(at, end), places[part])
        number = np.arange(len(row)) - np.repeat(ends[part] - places[part] - (ends[at] - places[at]), places[part])
        yield starts[doc[row]] + number * width[row], period[row]
        at = end


def find_runs(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, start, length and period of all runs, in this order.

    ``words`` holds the documents' words end to end, as numbers from 0, and
    ``sizes`` how many each document has.
    """
    ends = np.cumsum(sizes)
    known = int(words.max(initial=0)) + 2
    # Before, between and after the documents stand words that occur once.
    joined = np.insert(words.astype(np.int64) + 1, np.append(0, ends), known + np.arange(len(sizes) + 1)).astype(np.uint32)
    starts = ends - sizes + np.arange(len(sizes)) + 1
    after, before, found = None, None, [np.zeros((0, 3), np.int64)]
    for place, period in _grids(starts, sizes):
        same = joined[place] == joined[place + period]
        place, period = place[same], period[same]
        if not len(place):
            continue
        if after is None:
            after, before = CommonPrefixes(joined), CommonPrefixes(joined[::-1].copy())
        last = len(joined) - 1 - place
        back = before.lengths(last - period, last)
        length = after.lengths(place, place + period) + back - 1 + period
        counts = length >= np.maximum(LEAST_WORDS, LEAST_TIMES * period)
        found.append(np.unique(np.stack([(place - back + 1)[counts], length[counts], period[counts]], 1), axis=0))
    start, length, period = np.unique(np.concatenate(found), axis=0).T
    # The same stretch is also found with multiples of its period.
    smallest = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[: len(start)]
    start, length, period = start[smallest], length[smallest], period[smallest]
    order = np.lexsort([period, start])
    start, length, period = start[order], length[order], period[order]
    doc = np.searchsorted(starts, start, "right") - 1
    return doc, start - starts[doc], length, period


def _collapse(texts: pa.StringArray) -> pa.StructArray:
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    words = split.flatten()
    filled = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    bounds = np.concatenate([[0], np.cumsum(filled)])[split.offsets.to_numpy() - split.offsets[0].as_py()]
    words, sizes = words.filter(pa.array(filled)), np.diff(bounds)
    doc, start, length, period = find_runs(words.dictionary_encode().indices.to_numpy(), sizes)
    gone = np.zeros(len(words) + 1, np.int64)
    np.add.at(gone, bounds[doc] + start + period, 1)
    np.add.at(gone, bounds[doc] + start + length, -1)
    kept = np.cumsum(gone)[:-1] == 0
    left = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(kept)])[bounds].astype(np.int32), words.filter(pa.array(kept)))
    runs = pa.StructArray.from_arrays([start, length, period], fields=list(_RESULT.field("runs").type.value_type))
    runs = pa.ListArray.from_arrays(np.searchsorted(doc, np.arange(len(sizes) + 1)).astype(np.int32), runs)
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), runs, pc.binary_join(left, " ")], fields=list(_RESULT))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """All documents with one more column, their last: a struct of ``n_words``, ``runs`` and ``text``.

    Words are what white space (space, tab, line feed, vertical tab, form
    feed, carriage return) separates.  ``runs`` lists every run's ``start``
    (the number of its first word, from 0), ``length`` and ``period`` in
    words, by start and then period.  ``text`` holds the words that no run
    contains after its first period, joined by one space.

    A null or empty text has no words, no runs and an empty ``text``.  Each
    row is judged by itself, so copies get equal results and an empty table
    gives none.  The column is named ``repeats``, lengthened if ``docs`` has
    that name.
    """
    name = unused_name(docs, "repeats")
    names = [*docs.columns, name]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_blocks(batch, BLOCK_BYTES):
                yield pa.RecordBatch.from_arrays([*rows.columns, _collapse(rows.column("text"))], names=names)

    result = "struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, text: string>"
    return docs.mapInArrow(search, docs.withColumn(name, F.lit(None).cast(result)).schema)


def run_report(docs: DataFrame) -> DataFrame:
    """One row for each document: how many runs it has, the run with the most periods, and digests.

    That run is given by ``start``, ``length``, ``period`` and
    ``exponent_milli``, the periods it holds in thousandths, rounded down; of
    equals the first counts, and without runs all four are null.
    ``runs_sha256`` is the digest of all runs written as lines of
    ``start,length,period``, ``collapsed_sha256`` that of the words left.
    """
    found = collapse_runs(docs.select("doc_id", "text")).select("doc_id", "repeats.*")
    runs = F.col("runs")
    longer = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    best = F.aggregate(runs, F.lit(None).cast("struct<start: long, length: long, period: long>"), lambda best, run: F.when(longer(best, run), run).otherwise(best))
    lines = F.transform(runs, lambda run: F.format_string("%d,%d,%d\n", run["start"], run["length"], run["period"]))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
