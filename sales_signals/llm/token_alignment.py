"""Set the tokens that two tokenizers make of the same text side by side.

Byte offsets at which tokens of both end cut a text into groups, each with the
tokens of either tokenizer that spell the same bytes.  The last two tokens of a
group end together and form a link.  Over a whole corpus, links tell which
tokens of the vocabularies stand for each other.

What is known about a stretch of text is a fragment: the tokens that end in it
and the places where two end together.  Tokens before the first such place
belong to a group that began earlier, those after the last one to a group that
is still open, and all between are whole groups.  Fragments of neighbouring
stretches join into one, in any order of joining.  So a very long text is cut
into byte ranges that separate tasks align, and their fragments are joined in a
tree.  A task encodes its range from the last word gap before it to the first
one after it, as both tokenizers start afresh at a gap.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sales_signals.llm.frames import unused_name
from sales_signals.llm.token_ids import text_blocks
from sales_signals.plans.checkpoints import stored

#: Longer texts are cut into ranges of so many bytes; fragments joined at a time; bytes encoded at once.
RANGE_BYTES, JOINED, BLOCK_BYTES = 1 << 16, 8, 1 << 21
#: How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_FRAGMENT = {"a": "array<int>", "b": "array<int>", "a_ends": "array<int>", "b_ends": "array<int>", "same_bytes": "boolean"}
_REPORT = {"n_a": "long", "n_b": "long", "n_groups": "long", "groups_sha256": "string", "pairs": "array<long>", "times": "array<int>"}


@dataclass(frozen=True)
class Vocabularies:
    """Files of a byte-level vocabulary (ranks, as tiktoken reads them) and of a SentencePiece model."""

    ranks: bytes
    pieces: bytes

    @staticmethod
    def read(ranks_path: str, pieces_path: str) -> Vocabularies:
        with open(ranks_path, "rb") as ranks, open(pieces_path, "rb") as pieces:
            return Vocabularies(ranks.read(), pieces.read())


def _lists(sizes: np.ndarray, values: np.ndarray, kind: pa.DataType = pa.int32()) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), pa.array(values, kind))


def _per_row(row: np.ndarray, rows: int) -> np.ndarray:
    return np.bincount(row, minlength=rows)


class _Aligner:
    def __init__(self, vocabularies: Vocabularies):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabularies.ranks.splitlines())}
        self.byte_level = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.model = SentencePieceProcessor(model_proto=vocabularies.pieces)
        a, b = [b""] * (max(ranks.values()) + 1), []
        for token, rank in ranks.items():
            a[rank] = token
        for i in range(self.model.vocab_size()):
            piece = self.model.id_to_piece(i)
            b.append(bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode())
        self.tokens = pa.array(a, pa.binary()), pa.array(b, pa.binary())

    def _encode(self, texts: pa.StringArray) -> list[list]:
        a = [self.byte_level.encode_ordinary(text) for text in pc.binary_join_element_wise("", texts, " ").to_pylist()]
        return [a, self.model.encode(texts.to_pylist(), num_threads=1)]

    def _spelled(self, ids: list, tokens: pa.BinaryArray, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All ids, the text and the length in bytes of each, and which texts they spell exactly."""
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((i for part in ids for i in part), np.int32, int(sizes.sum()))
        joined = tokens.take(pa.array(flat))
        ends = np.frombuffer(joined.buffers()[1], np.int32)[: len(joined) + 1]
        bounds = ends[np.concatenate([[0], np.cumsum(sizes)])]
        found = memoryview(joined.buffers()[2] or b"").cast("B")
        exact = np.array([found[start:end] == b" " + text.encode() for text, start, end in zip(texts.to_pylist(), bounds[:-1], bounds[1:])], bool)
        return flat, np.repeat(np.arange(len(ids)), sizes), np.diff(ends), exact

    def fragments(self, texts: pa.StringArray, low: np.ndarray, high: np.ndarray) -> list[pa.Array]:
        """The fragment of each text, of tokens that end after byte ``low`` and not after ``high``; a space stands before the text."""
        a, b = (self._spelled(ids, tokens, texts) for ids, tokens in zip(self._encode(texts), self.tokens))
        same = a[3] & b[3]
        sizes = np.where(same, pc.binary_length(texts).to_numpy() + 1, 0)
        starts = np.cumsum(sizes) - sizes
        sides, marks = [], []
        for ids, text, length, _ in (a, b):
            use = same[text]
            ids, text, end = ids[use], text[use], np.cumsum(length[use])
            mark = np.zeros(int(sizes.sum()) + 1, bool)
            mark[end] = True
            inside = (end - starts[text] > low[text]) & (end - starts[text] <= high[text])
            sides.append((ids[inside], text[inside], end[inside]))
            marks.append(mark)
        lists, ends = [], []
        for (ids, text, end), other in zip(sides, reversed(marks)):
            count = _per_row(text, len(texts))
            lists.append(_lists(count, ids))
            together = np.flatnonzero(other[end])
            ends.append(_lists(_per_row(text[together], len(texts)), together + 1 - (np.cumsum(count) - count)[text[together]]))
        return [*lists, *ends, pa.array(same)]


class _Reporter:
    """Counts and digests of whole texts, made from their fragments."""

    def __init__(self, a_tokens: int, b_tokens: int):
        self.a_tokens = a_tokens
        names = [f"{i}{after}" for size, marks in ((a_tokens, ",|"), (b_tokens, ",;")) for after in marks for i in range(size)]
        self.names, self.first = pa.array(names), (0, 2 * a_tokens)
        self.last = a_tokens, b_tokens

    def report(self, a: pa.ListArray, b: pa.ListArray, a_ends: pa.ListArray, b_ends: pa.ListArray) -> list[pa.Array]:
        rows = len(a)
        sizes = [pc.list_value_length(x).to_numpy().astype(np.int64) for x in (a, b)]
        ids = [x.flatten().to_numpy() for x in (a, b)]
        groups = pc.list_value_length(a_ends).to_numpy().astype(np.int64)
        row = np.repeat(np.arange(rows), groups)
        ends = [x.flatten().to_numpy() + (np.cumsum(size) - size)[row] for x, size in zip((a_ends, b_ends), sizes)]
        counts = [np.diff(end, prepend=0) for end in ends]
        # A group is written with the tokens of the first tokenizer before those of the second.
        order = np.empty(sum(map(len, ids)), np.int64)
        before = ends[1] - counts[1], ends[0]
        for side in (0, 1):
            code = ids[side] + self.first[side]
            code[ends[side] - 1] += self.last[side]
            order[np.arange(len(code)) + np.repeat(before[side], counts[side])] = code
        written = self.names.take(pa.array(order))
        offsets = np.frombuffer(written.buffers()[1], np.int32)[: len(written) + 1]
        bounds = offsets[np.concatenate([[0], np.cumsum(sizes[0] + sizes[1])])].tolist()
        text = memoryview(written.buffers()[2] or b"")
        digests = [hashlib.sha256(text[start : end - 1]).hexdigest() if end > start else "" for start, end in zip(bounds[:-1], bounds[1:])]
        pair = ids[1][ends[1] - 1].astype(np.int64) * self.a_tokens + ids[0][ends[0] - 1]
        order = np.lexsort([pair, row])
        pair, row = pair[order], row[order]
        first = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (row[1:] != row[:-1]))[: len(pair)])
        distinct = _per_row(row[first], rows)
        return [pa.array(sizes[0]), pa.array(sizes[1]), pa.array(groups), pa.array(digests, pa.string()), _lists(distinct, pair[first], pa.int64()), _lists(distinct, np.diff(first, append=len(pair)))]


def _ranges(text: str) -> Iterator[tuple[str, int, int]]:
    """Cut a long text into ranges, each with the words around it and its first and last byte there."""
    data = text.encode()
    byte = np.frombuffer(data, np.uint8)
    letter = ((byte | 32) >= ord("a")) & ((byte | 32) <= ord("z"))
    gaps = np.flatnonzero(letter[:-2] & (byte[1:-1] == ord(" ")) & letter[2:]) + 1
    cuts = [0]
    for cut in range(RANGE_BYTES, len(data), RANGE_BYTES):
        if np.searchsorted(gaps, cuts[-1], "right") < np.searchsorted(gaps, cut):  # without a gap, the range goes on
            cuts.append(cut)
    for low, high in zip(cuts, [*cuts[1:], len(data) + 1]):
        before = int(np.searchsorted(gaps, low)) - 1
        after = int(np.searchsorted(gaps, high))
        start = int(gaps[before]) + 1 if before >= 0 else 0
        end = int(gaps[after]) if after < len(gaps) else len(data)
        yield data[start:end].decode(), low - start, high - start


def _joined(left: Column, right: Column) -> Column:
    """Two neighbouring fragments as one."""
    both = lambda side: F.concat(left[side], right[side])
    ends = lambda side: F.concat(left[f"{side}_ends"], F.transform(right[f"{side}_ends"], lambda end: end + F.size(left[side])))
    return F.struct(both("a").alias("a"), both("b").alias("b"), ends("a").alias("a_ends"), ends("b").alias("b_ends"), (left["same_bytes"] & right["same_bytes"]).alias("same_bytes"))


def join_fragments(fragments: DataFrame, parts: int) -> DataFrame:
    """One fragment for each ``text_number`` out of up to ``parts``, numbered from 0 by ``part``."""
    names = list(_FRAGMENT)
    nothing = F.struct(*[(F.lit(True) if kind == "boolean" else F.array().cast(kind)).alias(name) for name, kind in _FRAGMENT.items()])
    while parts > 1:
        of = F.expr(f"part div {JOINED}").cast("int").alias("part")
        grouped = fragments.groupBy("text_number", of).agg(F.array_sort(F.collect_list(F.struct("part", F.struct(*names).alias("fragment")))).alias("parts"))
        fragments = grouped.select("text_number", "part", F.aggregate("parts", nothing, lambda left, next: _joined(left, next["fragment"])).alias("whole")).select("text_number", "part", "whole.*")
        parts = -(-parts // JOINED)
    return fragments


def alignments(docs: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """``doc_id`` and, for each document, the groups that two tokenizers share, as counts and digests.

    ``n_a`` and ``n_b`` are the numbers of tokens of the byte-level and the
    SentencePiece vocabulary, ``groups_sha256`` the digest of all groups
    written as ``a1,a2|b1;a3|b2,b3``.  ``pairs`` lists the different links,
    each as the second token's id times the size of the first vocabulary plus
    the first token's id, and ``times`` how often each occurs.

    A text counts with a space in front, and names of special tokens in it are
    plain text.  Texts that are null or empty, or that either tokenizer would
    not spell exactly, have no tokens: zeros, empty lists and an empty digest.
    Each row is aligned by itself, so repeated rows give repeated results.
    """
    kind = dict(docs.dtypes)["doc_id"]
    docs = docs.select("doc_id", "text")
    report = ", ".join(f"{name} {type_}" for name, type_ in _REPORT.items())
    fragment = ", ".join(f"{name} {type_}" for name, type_ in _FRAGMENT.items())

    def report_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _Aligner(vocabularies)
        reporter = _Reporter(*map(len, aligner.tokens))
        for batch in batches:
            for rows in text_blocks(batch, BLOCK_BYTES):
                texts = rows.column("text")
                *found, same = aligner.fragments(texts, np.zeros(len(texts), np.int64), pc.binary_length(texts).to_numpy() + 1)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *reporter.report(*found)], names=["doc_id", *_REPORT])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, text in zip(batch.column("text_number").to_pylist(), batch.column("text").to_pylist()):
                texts, low, high = zip(*_ranges(text))
                yield pa.RecordBatch.from_arrays([pa.array([number] * len(texts)), pa.array(range(len(texts)), pa.int32()), pa.array(texts), pa.array(low, pa.int64()), pa.array(high, pa.int64())], names=["text_number", "part", "text", "low", "high"])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _Aligner(vocabularies)
        for batch in batches:
            for rows in text_blocks(batch, BLOCK_BYTES):
                found = aligner.fragments(rows.column("text"), rows.column("low").to_numpy(), rows.column("high").to_numpy())
                yield pa.RecordBatch.from_arrays([rows.column("text_number"), rows.column("part"), *found], names=["text_number", "part", *_FRAGMENT])

    def report_joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reporter = _Reporter(*map(len, _Aligner(vocabularies).tokens))
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("text_number"), *reporter.report(*(batch.column(name) for name in ("a", "b", "a_ends", "b_ends")))], names=["text_number", *_REPORT])

    size = F.coalesce(F.octet_length("text"), F.lit(0))
    nothing = docs.where(size == 0).selectExpr("doc_id", *[("0L" if type_ == "long" else "''" if type_ == "string" else f"cast(array() as {type_})") + f" as {name}" for name, type_ in _REPORT.items()])
    short = docs.where((size > 0) & (size <= RANGE_BYTES)).mapInArrow(report_short, f"doc_id {kind}, {report}")
    # Written once, so that each text keeps its number.
    long = stored(docs.where(size > RANGE_BYTES).withColumn("text_number", F.monotonically_increasing_id()))
    longest = long.select(F.max(F.octet_length("text"))).first()[0]
    if not longest:
        return short.unionByName(nothing)
    ranges = long.select("text_number", "text").mapInArrow(cut, "text_number long, part int, text string, low long, high long")
    fragments = ranges.repartition("text_number", "part").mapInArrow(align, f"text_number long, part int, {fragment}")
    whole = join_fragments(fragments, -(-longest // RANGE_BYTES))
    none = [F.when(F.col("same_bytes"), F.col(name)).otherwise(F.array().cast(type_)).alias(name) for name, type_ in _FRAGMENT.items() if name != "same_bytes"]
    reported = whole.select("text_number", *none).mapInArrow(report_joined, f"text_number long, {report}")
    return short.unionByName(nothing).unionByName(long.select("doc_id", "text_number").join(reported, "text_number").drop("text_number"))


def with_link_counts(aligned: DataFrame, a_tokens: int) -> DataFrame:
    """Aligned documents with ``n_links``, ``n_best`` and ``count_sum``.

    The count of a pair of tokens is how many links of the whole corpus join
    them.  ``count_sum`` adds up the counts of a document's links, and
    ``n_best`` tells how many have the highest count of their second token.

    All counts are sent to every task.  Tokens that end together end with the
    same bytes, so the shorter one is an ending of the longer: a vocabulary of
    50,000 tokens allows a few hundred thousand such pairs, whatever the size
    of the corpus.
    """
    links = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("link.*")
    counted = links.groupBy("pairs").agg(F.sum("times").alias("links")).toArrow().sort_by("pairs")
    pair, count = (counted.column(name).to_numpy() for name in ("pairs", "links"))
    starts = np.flatnonzero(np.diff(pair // a_tokens, prepend=-1))
    best = count == np.repeat(np.maximum.reduceat(count, starts), np.diff(starts, append=len(pair))) if len(pair) else count > 0

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column("pairs")).to_numpy()
            row = np.repeat(np.arange(len(sizes)), sizes)
            at, times = np.searchsorted(pair, batch.column("pairs").flatten().to_numpy()), batch.column("times").flatten().to_numpy().astype(np.int64)
            totals = []
            for value in (times, times * best[at], times * count[at]):
                total = np.zeros(len(sizes), np.int64)
                np.add.at(total, row, value)
                totals.append(pa.array(total))
            kept = [batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays([*kept, *totals], names=[*names, *added])

    names, added = [c for c in aligned.columns if c not in ("pairs", "times")], ["n_links", "n_best", "count_sum"]
    schema = aligned.select(*names, *[F.lit(0).cast("long").alias(name) for name in added]).schema
    return aligned.mapInArrow(sums, schema)


def link_report(docs: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """Every document's numbers of tokens, groups and links, with the digest of its groups."""
    a_tokens = 1 + max(int(line.split()[1]) for line in vocabularies.ranks.splitlines())
    return with_link_counts(stored(alignments(docs, vocabularies)), a_tokens)
