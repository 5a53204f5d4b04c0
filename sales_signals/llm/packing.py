"""Pack documents into training sequences that hold each source in its share.

Each source is a queue of tokens, documents end to end.  Deficit round-robin
serves the queues in turns of a fixed number of tokens, the fewer the more
sources there are (see :func:`turn_tokens`).  The next turn goes to the source
that is furthest behind its share, so every sequence holds the sources in
proportion, up to one turn each, and what a source is owed is carried to the
next sequence.  Within a sequence the turns of one source lie side by side, so
a document is cut only where its source's part of a sequence ends.

That order needs no pass over the data in sequence.  The place of a source's
``i``-th turn is the number of turns, of any source, that fall due before it;
with whole-numbered shares it follows by exact division.  Each document
therefore finds the places of its tokens by itself, from its start in its
queue, and deficits carry over from one partition to the next as they do
between sequences.  When a queue is empty the others share its turns.  The
last, shorter turn of each source follows at the end.  Only the very last
sequence can be shorter than the others.

Null texts are empty; every document ends with the separator.  A null source
is a source of its own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sales_signals.llm.token_ids import WordEncoder, id_type, read_tokenizer, text_blocks
from sales_signals.plans.checkpoints import stored

SEQUENCE_TOKENS = 4096
#: The longest and the shortest turn; shorter ones would cut documents into scraps.
TURN, LEAST_TURN = 1024, 128
SEPARATOR = 2
#: Parts into which the whole mixture is divided when shares are made whole numbers.
PARTS = 1 << 20

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def turn_tokens(sources: int) -> int:
    """Tokens of a turn: a power of two, so that up to 32 equal sources all have a turn in every sequence."""
    turn = TURN
    while turn > LEAST_TURN and turn * sources > SEQUENCE_TOKENS:
        turn //= 2
    return turn


def turn_places(source: np.ndarray, turn: np.ndarray, shares: np.ndarray, full_turns: np.ndarray) -> np.ndarray:
    """How many full turns of all sources come before the given ones; ties go to the source listed first."""
    place = np.zeros(len(turn), np.int64)
    own = shares[source]
    for other in range(len(shares)):
        due = (turn + 1) * shares[other] - (other >= source)
        place += np.minimum(due // own, full_turns[other])
    return place


def turns_before(place: np.ndarray, shares: np.ndarray, full_turns: np.ndarray) -> np.ndarray:
    """How many turns of each source are among the first ``place`` turns of all; a row for each place."""
    source, wanted = np.tile(np.arange(len(shares)), len(place)), np.repeat(place, len(shares))
    low, high = np.zeros(len(source), np.int64), full_turns[source]
    while len(at := np.flatnonzero(low < high)):
        middle = (low[at] + high[at]) // 2
        early = turn_places(source[at], middle, shares, full_turns) < wanted[at]
        low[at], high[at] = np.where(early, middle + 1, low[at]), np.where(early, high[at], middle)
    return low.reshape(len(place), len(shares))


def _cut_at(start: np.ndarray, length: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut ranges at multiples of ``step``: the range each part is of, its start and its length."""
    first = start // step
    parts = np.maximum((start + length - 1) // step - first + 1, 1)
    of = np.repeat(np.arange(len(start)), parts)
    number = first[of] + np.arange(len(of)) - (np.cumsum(parts) - parts)[of]
    begin = np.maximum(start[of], number * step)
    return of, begin, np.minimum(start[of] + length[of], (number + 1) * step) - begin


def encoded(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``source``, packed ``ids``, their number, and the tokens of the source before them in the same task."""
    tokenizer = read_tokenizer(tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before, task = WordEncoder(tokenizer), {}, TaskContext.get().partitionId()
        end = np.array([SEPARATOR], encoder.dtype).tobytes()
        for batch in batches:
            for rows in text_blocks(batch):
                ids, bounds = encoder.encode(rows.column("text"))
                tokens, starts = np.diff(bounds) + 1, []
                for source, size in zip(rows.column("source").to_pylist(), tokens.tolist()):
                    starts.append(before.get(source, 0))
                    before[source] = starts[-1] + size
                packed = [ids[a:b].tobytes() + end for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id"), rows.column("source"), pa.array(packed, pa.binary()), tokens, pa.array(starts, pa.int64()), np.full(len(rows), task, np.int64),
                ], names=["doc_id", "source", "ids", "tokens", "before", "task"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), "text")
    return texts.mapInArrow(encode, "doc_id long, source string, ids binary, tokens long, before long, task long")


def pack(docs: DataFrame, tokenizer_path: str, shares: dict[str, float] | None = None) -> DataFrame:
    """Pieces of documents and their places in sequences of ``SEQUENCE_TOKENS``; each token lies in exactly one piece.

    ``shares`` gives sources their part of the mixture, 0 or more; without it
    each source has its share of all tokens, and all queues end together.
    Sources not named in ``shares`` keep theirs.
    """
    tokens = stored(encoded(docs, tokenizer_path))
    vocabulary = id_type(WordEncoder(read_tokenizer(tokenizer_path)).tokenizer.get_vocab_size())
    # One row per task and source: their number does not grow with a source's documents.
    parts = tokens.groupBy("task", "source").agg(F.sum("tokens").alias("total"))
    before = F.sum("total").over(Window.partitionBy("source").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select(F.col("task").alias("in_task"), F.col("source").alias("of_source"), F.coalesce(before, F.lit(0)).alias("queued"))
    totals = sorted(((r.source, r.total) for r in parts.groupBy("source").agg(F.sum("total").alias("total")).collect()), key=lambda x: (x[0] is not None, x[0]))
    sources = {source: i for i, (source, _) in enumerate(totals)}
    total = np.array([n for _, n in totals], np.int64)
    wanted = np.array([(shares or {}).get(source, n / total.sum()) for source, n in totals])
    weights = np.maximum(1, np.rint(wanted / max(wanted.sum(), 1e-300) * PARTS)).astype(np.int64)
    turn_size = turn_tokens(len(totals))
    turns = SEQUENCE_TOKENS // turn_size
    full = total // turn_size
    # The last turn of each source, shorter than the others, follows after all full ones.
    last = full.sum() * turn_size + np.cumsum(total % turn_size) - total % turn_size

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = lambda name: batch.column(name).to_numpy(zero_copy_only=False).astype(np.int64)
            start, length = column("before") + column("queued"), column("tokens")
            source = np.array([sources[s] for s in batch.column("source").to_pylist()], np.int64)
            doc, at, size = _cut_at(start, length, turn_size)
            own, turn = source[doc], at // turn_size
            sequence = np.where(turn < full[own], turn_places(own, turn, weights, full) // turns, -1)
            # What a document has in one sequence is one piece, in its source's part of that sequence.
            first = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (sequence[1:] != sequence[:-1]))[: len(doc)])
            size = np.add.reduceat(size, first)
            doc, at, own, sequence = doc[first], at[first], own[first], sequence[first]
            ends, number = np.unique(np.concatenate([sequence, sequence + 1]), return_inverse=True)
            before = turns_before(np.clip(ends * turns, 0, full.sum()), weights, full)
            begins, held = before[number[: len(own)]], before[number[len(own) :]] - before[number[: len(own)]]
            ahead = np.where(np.arange(len(full)) < own[:, None], held, 0).sum(axis=1)
            part = sequence * SEQUENCE_TOKENS + (ahead - begins[np.arange(len(own)), own]) * turn_size
            stream = at + np.where(sequence < 0, last[own] - full[own] * turn_size, part)
            # Only pieces of last turns can still cross the end of a sequence.
            of, begin, size = _cut_at(stream, size, SEQUENCE_TOKENS)
            doc, at = doc[of], at[of] + begin - stream[of] - start[doc[of]]
            ids = [np.frombuffer(x.as_buffer(), vocabulary).astype("<u4") for x in batch.column("ids")]
            sums = [zlib.crc32(ids[d][a : a + n]) for d, a, n in zip(doc.tolist(), at.tolist(), size.tolist())]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(doc)), at, size, pa.array(sums, pa.int64()), length[doc], begin // SEQUENCE_TOKENS, begin % SEQUENCE_TOKENS,
            ], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    same = (F.col("task") == F.col("in_task")) & F.col("source").eqNullSafe(F.col("of_source"))
    return tokens.join(starts, same).select("doc_id", "source", "ids", "tokens", "before", "queued").mapInArrow(place, PIECES)
