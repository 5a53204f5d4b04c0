"""Remove passages that already stand earlier in the corpus.

A window is a fixed number of consecutive words of one document.  Every word
covered by a window whose words also start earlier, in the same order, is
removed: earlier means a smaller ``doc_id``, or the same document and an
earlier start.  Windows are judged on the input, not on what is left of it.

The windows are never shuffled one by one.  Each is assigned to its
minimiser, the smallest hash among its short word runs; neighbouring windows
mostly share it and travel together as one packed string of 64-bit window
fingerprints to the minimiser's bucket.  There, sorting brings equal windows
together and all but the first are repeats.  Repeats found within one block
of documents are settled before the shuffle, so a passage that very many
documents share is sent once per block.  Minimisers that many documents of a
sample hold are dealt out by window instead; this spreads the work and does
not change the result.  A bucket that still outgrows a fixed number of windows
is not sorted in one task but dealt out by window in a second shuffle, so the
memory of a task does not grow with the corpus.

Null texts and texts shorter than a window keep all their words.  Rows
without ``doc_id`` are passed through and take no part.  Wholly repeated rows
are one document.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_signals.llm.frames import unused_name, word_hashes
from sales_signals.llm.sequences import blocks, mix, rolling_hash, sliding_min
from sales_signals.plans.checkpoints import stored

#: Words in the short runs among which a window's minimiser is chosen.
ANCHOR_WORDS = 4
#: Documents sampled to find very common minimisers, and the share of them that makes one common.
SAMPLE_DOCUMENTS, COMMON_SHARE = 20_000, 0.005
#: Windows of one bucket that a task sorts in memory.
BUCKET_WINDOWS = 1 << 21

#: Runs of consecutive windows: with fingerprints those still to be compared, without any those known to be repeats.
_PACKED = pa.schema([("bucket", pa.int32()), ("doc_id", pa.int64()), ("start", pa.int32()), ("length", pa.int32()), ("prints", pa.binary())])
_PACKED_COLUMNS = "bucket int, doc_id long, start int, length int, prints binary"


def _windows(words: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Row, start, fingerprint and minimiser of every window that lies within one row."""
    prints = rolling_hash(words, window)
    anchors = sliding_min(mix(rolling_hash(words, ANCHOR_WORDS)), window - ANCHOR_WORDS + 1)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(prints)]
    at = np.flatnonzero(np.arange(len(prints)) + window <= bounds[1:][row])
    row = row[at]
    return row, at - bounds[row], prints[at], anchors[at]


def _repeats(prints: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which windows equal an earlier one; the windows come in order of document and start."""
    order = np.argsort(prints, kind="stable")
    ordered = prints[order]
    head = np.ones(len(order), bool)
    head[1:] = ordered[1:] != ordered[:-1]
    first = order[np.maximum.accumulate(np.where(head, np.arange(len(order)), 0))]
    again = np.zeros(len(order), bool)
    again[order] = (doc[order] != doc[first]) | (start[order] != start[first])
    return again


def _runs(*changes: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run of consecutive starts within which no given array changes."""
    new = np.ones(len(start), bool)
    new[1:] = start[1:] != start[:-1] + 1
    for values in changes:
        new[1:] |= values[1:] != values[:-1]
    first = np.flatnonzero(new)
    return first, np.diff(np.append(first, len(start)))


def _pack(batches: Iterator[pa.RecordBatch], window: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.sort_by("doc_id")
        for rows, words, bounds in blocks(batch, "words"):
            row, start, prints, anchors = _windows(words, bounds, window)
            if not len(row):
                continue
            doc = rows.column("doc_id").to_numpy()[row]
            again = _repeats(prints, doc, start)
            bucket = np.where(np.isin(anchors, common), prints, anchors) if len(common) else anchors
            bucket = np.where(again, mix(doc.view(np.uint64)), bucket)
            first, length = _runs(row, again, bucket, start=start)
            yield _packed(bucket[first], doc[first], start[first], length, again[first], prints[~again])


def _packed(bucket: np.ndarray, doc: np.ndarray, start: np.ndarray, length: np.ndarray, known: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
    """Runs of windows as rows; ``prints`` holds the fingerprints of all runs that are not ``known`` repeats, end to end."""
    ends = np.concatenate([[0], np.cumsum(np.where(known, 0, 8 * length))]).astype(np.int32)
    packed = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(prints.tobytes())])
    return pa.RecordBatch.from_arrays([
        (bucket >> np.uint64(32)).astype(np.uint32).view(np.int32), doc, start.astype(np.int32), length.astype(np.int32), packed,
    ], schema=_PACKED)


def _unpacked(table: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Which runs are known repeats, and document, start and fingerprint of every window of the others."""
    doc, start, length = (table.column(c).to_numpy() for c in ("doc_id", "start", "length"))
    packed = table.column("prints")
    bounds = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset : packed.offset + len(packed) + 1]
    known = np.diff(bounds) == 0
    prints = np.frombuffer(packed.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]].view(np.uint64)
    size = np.where(known, 0, length)
    owner = np.repeat(np.arange(len(size)), size)
    at = start[owner] + np.arange(len(owner)) - (np.cumsum(size) - size)[owner]
    return known, doc[owner], at, prints


def _settle(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
    """The repeated windows of whole buckets, as runs."""
    table = pa.Table.from_batches(rows).combine_chunks().to_batches()[0]
    known, doc, at, prints = _unpacked(table)
    found = np.flatnonzero(_repeats(prints, doc, at))
    first, run = _runs(doc[found], start=at[found])
    old = [table.column(c).to_numpy()[known] for c in ("doc_id", "start", "length")]
    doc, start, length = (np.concatenate(pair) for pair in zip(old, (doc[found[first]], at[found[first]], run)))
    return _packed(np.zeros(len(doc), np.uint64), doc, start, length, np.ones(len(doc), bool), prints[:0])


def _deal_out(table: pa.RecordBatch) -> pa.RecordBatch:
    """The windows of a part of a bucket one by one, each in the bucket of its own fingerprint, and known repeats as they are."""
    known, doc, at, prints = _unpacked(table)
    old = [table.column(c).to_numpy()[known] for c in ("doc_id", "start", "length")]
    doc, start, length = (np.concatenate(pair) for pair in zip(old, (doc, at, np.ones(len(at), np.int32))))
    bucket = np.concatenate([np.zeros(known.sum(), np.uint64), prints])
    return _packed(bucket, doc, start, length, np.arange(len(doc)) < known.sum(), prints)


def _count(batches: Iterator[pa.RecordBatch], most: int | None) -> Iterator[pa.RecordBatch]:
    """Repeated windows of a partition that is sorted by bucket; holds one bucket and a batch at a time.

    Of a bucket with more than ``most`` windows, all are dealt out for another
    comparison instead.
    """
    held: list[pa.RecordBatch] = []
    open_bucket, size = None, 0
    for batch in batches:
        if not len(batch):
            continue
        buckets = batch.column("bucket").to_numpy()
        # The open bucket may go on in this batch; whole buckets follow, and the last one stays open.
        going_on = int(np.searchsorted(buckets, open_bucket, "right")) if open_bucket is not None else 0
        last = max(going_on, int(np.searchsorted(buckets, buckets[-1])))
        for part in (batch.slice(0, going_on), batch.slice(last)):
            if not len(part):
                continue
            if part.column("bucket")[0].as_py() != open_bucket:
                if held:
                    yield _settle(held)
                held, open_bucket, size = [], part.column("bucket")[0].as_py(), 0
            size += int(part.column("length").to_numpy().sum())
            held.append(part)
            if most is not None and size > most:
                yield from map(_deal_out, held)
                held = []
        if last > going_on:
            yield _settle([batch.slice(going_on, last - going_on)])
    if held:
        yield _settle(held)


def _common_minimisers(hashed: DataFrame, window: int) -> np.ndarray:
    """Minimisers held by many sampled documents: at most a few thousand, since each must reach a fixed share."""
    rows = hashed.select(F.count(F.lit(1))).first()[0]
    sample = hashed.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, rows // SAMPLE_DOCUMENTS))) == 0)

    def minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words, bounds in blocks(batch, "words"):
                row, _, _, anchors = _windows(words, bounds, window)
                first, _ = _runs(row, anchors, start=np.arange(len(row)))
                yield pa.RecordBatch.from_arrays([anchors[first].view(np.int64)], names=["minimiser"])

    least = max(20, int(COMMON_SHARE * min(rows, SAMPLE_DOCUMENTS)))
    held = sample.mapInArrow(minimisers, "minimiser long").groupBy("minimiser").count().where(F.col("count") >= least)
    return np.array([r.minimiser for r in held.collect()], np.int64).view(np.uint64)


def _compared(packed: DataFrame, most: int | None) -> DataFrame:
    in_buckets = packed.repartition("bucket").sortWithinPartitions("bucket", "doc_id", "start")
    return in_buckets.mapInArrow(lambda batches: _count(batches, most), _PACKED_COLUMNS)


def repeated_runs(docs: DataFrame, window: int = 20, most: int = BUCKET_WINDOWS) -> DataFrame:
    """``doc_id`` and ``runs``: for each document with repeated windows, runs of their starts (``start``, ``length``).

    ``most`` bounds the windows of one bucket that a task holds; it does not
    change the result.
    """
    hashed = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), word_hashes(F.col("text")).alias("words"))
    common = _common_minimisers(hashed, window)
    packed = hashed.mapInArrow(lambda batches: _pack(batches, window, common), _PACKED_COLUMNS)
    first = stored(_compared(packed, most))
    dealt_out = F.octet_length("prints") > 0
    found = first.where(~dealt_out).unionByName(_compared(first.where(dealt_out), None))
    return found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("runs"))


def _cut(text: str | None, runs, window: int) -> tuple[str | None, int, int, str]:
    """The text without its repeated words, its word count, the words removed, and a digest of those kept."""
    kept = (text or "").encode().split()
    total = len(kept)
    if runs is not None and len(runs):
        gone = np.zeros(total + 1, np.int64)
        for run in runs:
            gone[run["start"]] += 1
            gone[min(total, run["start"] + run["length"] - 1 + window)] -= 1
        keep = np.cumsum(gone)[:total] == 0
        kept = [w for w, k in zip(kept, keep) if k]
        pieces = re.findall(r"([^\x20\x09-\x0D]+)([\x20\x09-\x0D]*)", text)
        text = "".join(w + gap for (w, gap), k in zip(pieces, keep) if k)
    return text, total, total - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()


def without_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """All documents with one more column, their last: a struct of the ``text`` without repeated words, ``n_words``, ``n_removed`` and ``kept_sha256``.

    The digest is that of the kept words joined by one space.  The column is
    named ``cut``, lengthened if ``docs`` has that name.
    """
    runs = unused_name(docs, "runs")
    cut = unused_name(docs, "cut")

    @F.pandas_udf("text string, n_words long, n_removed long, kept_sha256 string")
    def cut_text(text: pd.Series, found: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_cut(t, r, window) for t, r in zip(text, found)], columns=["text", "n_words", "n_removed", "kept_sha256"])

    found = repeated_runs(docs, window).select(F.col("doc_id").alias(f"{runs}_of"), F.col("runs").alias(runs))
    joined = docs.join(found, F.col("doc_id") == F.col(f"{runs}_of"), "left")
    # A filter on the result must not be moved below the function, which would then run twice.
    return joined.withColumn(cut, cut_text.asNondeterministic()("text", runs)).select(*docs.columns, cut)
