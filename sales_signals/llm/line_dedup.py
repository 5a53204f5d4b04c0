"""Delete runs of lines that already stand earlier in the corpus.

Lines are those with a visible character, compared whole and unchanged.  A run
counts if it has ``RUN_WORDS`` words or ``RUN_LINES`` lines, so one long
paragraph is enough, and short stock lines stay.

Repeats are found by winnowing.  From each line, the shortest run that counts
is taken forwards and backwards, and of its lines the one with the smallest
hash becomes a fingerprint.  A run that is repeated has the same fingerprints
in both places, while most lines of the corpus are none.  Each fingerprint
that occurs elsewhere is set against its first position (smallest ``doc_id``,
then the first line), and the match is extended both ways as far as the lines
agree.  Where the first position stands in other surroundings, the match may
end too soon; shortest runs there, with a shared fingerprint but in no match,
are looked up by a hash of their own.

A run is deleted unless it stands at its first position, also where its parts
stand first in different documents.  The first occurrence of a line is never
deleted, as each deleted line has an equal one before it.

Null and blank texts have no lines and stay as they are.  Rows without
``doc_id`` are passed through.  Wholly repeated rows are one document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sales_signals.llm.frames import unused_name, words
from sales_signals.llm.sequences import blocks, mix, rolling_hash
from sales_signals.plans.checkpoints import stored

#: A repeated run is deleted if it has this many words or this many lines.
RUN_WORDS, RUN_LINES = 50, 4

_RUN = pa.schema([("doc_id", pa.int64()), ("line", pa.int32()), ("end", pa.int32()), ("source_id", pa.int64())])

#: What makes a line count: a character other than ASCII white space.
_VISIBLE = re.compile(r"[^\x20\x09-\x0D]")


def _lines(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.regexp_like(line, F.lit(_VISIBLE.pattern)))


def shortest_runs(sizes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First line and end of the shortest runs that count, from every line forwards and backwards within its document."""
    before = np.concatenate([[0], np.cumsum(sizes)])
    at, row = np.arange(len(sizes)), np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    end = np.minimum(at + RUN_LINES, np.searchsorted(before, before[at] + RUN_WORDS))
    start = np.maximum(at + 1 - RUN_LINES, np.searchsorted(before, before[at + 1] - RUN_WORDS, "right") - 1)
    ahead, back = end <= bounds[1:][row], start >= bounds[:-1][row]
    runs = np.unique(np.concatenate([at[ahead] * (RUN_LINES + 1) + (end - at)[ahead], start[back] * (RUN_LINES + 1) + (at + 1 - start)[back]]))
    return runs // (RUN_LINES + 1), runs // (RUN_LINES + 1) + runs % (RUN_LINES + 1)


def fingerprints(lines: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The line with the smallest hash in each run; of equals the first."""
    least = start.copy()
    for step in range(1, RUN_LINES):
        at = np.minimum(start + step, end - 1)
        least = np.where(lines[at] < lines[least], at, least)
    return least


def _select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash, document and line of every fingerprint."""
    for batch in batches:
        for rows, lines, bounds in blocks(batch, "lines"):
            (_, sizes, _), = blocks(rows, "sizes", 1 << 62)
            chosen = np.unique(fingerprints(lines, *shortest_runs(sizes.astype(np.int64), bounds)))
            row = np.searchsorted(bounds, chosen, "right") - 1
            yield pa.RecordBatch.from_arrays([lines[chosen].view(np.int64), rows.column("doc_id").take(pa.array(row)), (chosen - bounds[row]).astype(np.int32)], names=["print", "doc_id", "line"])


def matches(own: np.ndarray, other: np.ndarray, sizes: np.ndarray, places: list[dict]) -> Iterator[tuple[int, int]]:
    """First line and end of the runs of ``own`` that count and agree with ``other``, around pairs of equal lines."""
    by_shift: dict[int, list[int]] = {}
    for place in places:
        by_shift.setdefault(place["line"] - place["source_line"], []).append(place["line"])
    for shift, found in by_shift.items():
        low, high = max(0, shift), min(len(own), len(other) + shift)
        breaks = np.flatnonzero(own[low:high] != other[low - shift : high - shift]) + low
        at = np.unique(np.searchsorted(breaks, found))
        for start, end in zip(np.append(low, breaks + 1)[at].tolist(), np.append(breaks, high)[at].tolist()):
            if end - start >= RUN_LINES or sizes[start:end].sum() >= RUN_WORDS:
                yield start, end


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        arrays = [[x.values.to_numpy() for x in batch.column(name)] for name in ("lines", "source_lines", "sizes")]
        for doc, source, places, own, other, sizes in zip(*(batch.column(name).to_pylist() for name in ("doc_id", "source_id", "places")), *arrays):
            found += [(doc, start, end, source) for start, end in matches(own, other, sizes, places)]
        yield pa.RecordBatch.from_pylist([dict(zip(_RUN.names, x)) for x in found], schema=_RUN)


def _uncovered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash of each shortest run that has a shared fingerprint and lies in no match."""
    for batch in batches:
        for rows, lines, bounds in blocks(batch, "lines"):
            (_, sizes, _), = blocks(rows, "sizes", 1 << 62)
            start, end = shortest_runs(sizes.astype(np.int64), bounds)
            shared, reach = np.zeros(len(lines), bool), np.zeros(len(lines), np.int64)
            for first, places, runs in zip(bounds.tolist(), rows.column("shared").to_pylist(), rows.column("runs").to_pylist()):
                shared[[first + line for line in places]] = True
                for run in runs or []:
                    reach[first + run["line"]] = max(reach[first + run["line"]], first + run["end"])
            open_ = shared[fingerprints(lines, start, end)] & (np.maximum.accumulate(reach)[start] < end)
            start, end = start[open_], end[open_]
            prints = np.zeros(len(start), np.uint64)
            for length in range(1, RUN_LINES + 1):
                same = end - start == length
                prints[same] = mix(rolling_hash(lines, length)[start[same]] + np.uint64(length))
            row = np.searchsorted(bounds, start, "right") - 1
            yield pa.RecordBatch.from_arrays([
                pa.array(prints.view(np.int64)), rows.column("doc_id").take(pa.array(row)),
                pa.array((start - bounds[row]).astype(np.int32)), pa.array((end - bounds[row]).astype(np.int32)),
            ], names=["print", "doc_id", "line", "end"])


def _with_first(prints: DataFrame) -> DataFrame:
    """Prints that occur more than once, with their first position."""
    first = prints.groupBy("print").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count(F.lit(1)).alias("places"))
    # Stored, so that Spark can split a very common print in the join.
    first = stored(first.where("places > 1").select("print", F.col("first.doc_id").alias("source_id"), F.col("first.line").alias("source_line")))
    return prints.join(first, "print")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Runs of lines that stand earlier: ``doc_id``, first ``line``, its ``end``, and ``source_id``, which holds them too."""
    lines = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), _lines(F.col("text")).alias("lines"))
    hashed = stored(lines.select(
        "doc_id", F.transform("lines", lambda x: F.xxhash64(x)).alias("lines"), F.transform("lines", lambda x: F.size(words(x)).cast("long")).alias("sizes"),
    ).where(F.size("lines") > 0).distinct())
    shared = stored(_with_first(hashed.mapInArrow(_select, "print long, doc_id long, line int")).drop("print"))
    later = "doc_id <> source_id or line <> source_line"
    pairs = shared.where(later).groupBy("doc_id", "source_id").agg(F.collect_list(F.struct("line", "source_line")).alias("places"))
    sources = hashed.select(F.col("doc_id").alias("source_id"), F.col("lines").alias("source_lines"))
    matched = stored(pairs.join(hashed, "doc_id").join(sources, "source_id").select("doc_id", "source_id", "places", "lines", "source_lines", "sizes").mapInArrow(_extend, "doc_id long, line int, end int, source_id long"))
    held = shared.groupBy("doc_id").agg(F.collect_list("line").alias("shared"))
    runs = matched.groupBy("doc_id").agg(F.collect_list(F.struct("line", "end")).alias("runs"))
    looked_up = stored(hashed.join(held, "doc_id").join(runs, "doc_id", "left").mapInArrow(_uncovered, "print long, doc_id long, line int, end int"))
    return matched.unionByName(_with_first(looked_up).where(later).select("doc_id", "line", "end", "source_id"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """All documents with repeated runs of lines cut from ``text``, and one more column, their last: how many lines went.

    That column is named ``n_removed``, lengthened if ``docs`` has the name.
    """
    removed, runs = unused_name(docs, "n_removed"), unused_name(docs, "runs")
    found = repeated_runs(docs).groupBy(F.col("doc_id").alias(f"{runs}_of")).agg(F.collect_list(F.struct("line", "end")).alias(runs))

    @F.pandas_udf("text string, n_removed long")
    def cut(text: pd.Series, found: pd.Series) -> pd.DataFrame:
        def kept(text, runs):
            if runs is None:
                return text, 0
            gone = {i for r in runs for i in range(r["line"], r["end"])}
            left, at = [], 0
            for line in text.split("\n"):
                visible = _VISIBLE.search(line) is not None
                if not visible or at not in gone:
                    left.append(line)
                at += visible
            return "\n".join(left), len(gone)

        return pd.DataFrame([kept(*x) for x in zip(text, found)], columns=["text", "n_removed"])

    # A filter on the result must not be moved below the function, which would then run twice.
    joined = docs.join(found, F.col("doc_id") == F.col(f"{runs}_of"), "left").withColumn(runs, cut.asNondeterministic()("text", runs))
    return joined.select(*[F.col(f"{runs}.text").alias(c) if c == "text" else c for c in docs.columns], F.col(f"{runs}.n_removed").alias(removed))
