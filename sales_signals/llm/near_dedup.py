"""Group near-duplicate documents.

Two documents are linked when the weighted Jaccard similarity of their
five-word shingles, counted with repeats, is at least 0.8; classes are the
connected components of these links.

BagMinHash gives each document a signature whose slots agree between two
documents with exactly that similarity as probability.  Every unit of a
shingle's count has its own Poisson process of random times, the same in all
documents; a slot keeps the earliest time that falls to it.  The units above
the first are drawn in blocks that double in size, so a shingle repeated a
million times costs twenty processes, and a process ends as soon as its time
is past every slot.

Bands of the signature bring candidates together.  Documents with equal word
sequences are represented by one of them.  In each band's bucket the document
with the most neighbours is compared with all others, exactly, on their
shingles.  Members that do not resemble it then meet two more members of the
bucket, and one of those that agree with them in the next band too.  So most
classes are found with work that grows with the members of a bucket, not with
their pairs.

Buckets that still hold several classes, such as texts on a common template,
are searched without gaps.  Each text's shingles are put in order, rare ones
first.  Two texts that are similar enough must share one of their first
shingles: all others together are too few for the threshold.  What the whole
template shares comes last and brings nobody together.  Every pair of
different classes that shares such a shingle is compared.  So two documents
at the threshold are missed only if they share no band, with a probability of
3 in 100,000.

Texts of one to four words are one shingle.  Documents without words (null,
empty or blank) are a class each.  Rows without ``doc_id`` are in no class and
are never dropped.  Rows with the same ``doc_id`` and text are one document, of
which one row is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_signals.llm.frames import unused_name, word_hashes
from sales_signals.llm.sequences import blocks, mix, rolling_hash
from sales_signals.operators.graph import connected_components
from sales_signals.plans.checkpoints import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_SLOTS = 20, 4
#: Shingles are counted for this many hash values; clashes cost time, never a pair.
COUNTERS = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every shingle; a row with fewer words than a shingle has has one."""
    sizes = np.diff(bounds)
    hashes = rolling_hash(words, SHINGLE_WORDS)
    row = np.repeat(np.arange(len(sizes)), sizes)[: len(hashes)]
    at = np.flatnonzero(np.arange(len(hashes)) + SHINGLE_WORDS <= bounds[1:][row])
    rows, found = [row[at]], [hashes[at]]
    for size in range(1, SHINGLE_WORDS):
        if len(short := np.flatnonzero(sizes == size)):
            rows.append(short)
            found.append(mix(rolling_hash(words, size)[bounds[short]] + np.uint64(size)))
    return np.concatenate(rows), np.concatenate(found)


def bag_signatures(row: np.ndarray, item: np.ndarray, weight: np.ndarray, rows: int, slots: int) -> np.ndarray:
    """BagMinHash signatures of ``rows`` bags, given each bag's distinct items and their whole-numbered weights."""
    levels = np.ceil(np.log2(weight)).astype(np.int64) + 1
    at = np.repeat(np.arange(len(row)), levels)
    level = np.arange(len(at)) - np.repeat(np.cumsum(levels) - levels, levels)
    below = np.where(level == 0, 0, 1 << np.maximum(level - 1, 0))  # a level covers as many units as lie below it, the first one unit
    units = np.maximum(below, 1)
    state = mix(item[at] + _STEP * (level + 1).astype(np.uint64))
    row, room, time = row[at], weight[at] - below, np.zeros(len(at))
    least, latest = np.full(rows * slots, np.inf), np.full(rows, np.inf)
    while len(state):
        state = mix(state + _STEP)
        time = time - np.log1p(-(state >> np.uint64(11)).astype(np.float64) * 2.0**-53) / units
        live = time < latest[row]
        state, time, row, room, units = state[live], time[live], row[live], room[live], units[live]
        draw = mix(state ^ _STEP)
        hit = (draw >> np.uint64(32)).astype(np.int64) % units < room
        np.minimum.at(least, row[hit] * slots + (draw[hit] % np.uint64(slots)).astype(np.int64), time[hit])
        latest = least.reshape(rows, slots).max(axis=1)
    return least.reshape(rows, slots)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, words, bounds in blocks(batch, "words"):
            count, sizes = len(rows), np.diff(bounds)
            owner = np.repeat(np.arange(count), sizes)
            place = (np.arange(len(words)) - bounds[owner] + 1).astype(np.uint64)
            sums = [np.zeros(count, np.uint64), np.zeros(count, np.uint64)]
            full = np.flatnonzero(sizes)
            for k, total in enumerate(sums):
                if len(full):
                    total[full] = np.add.reduceat(mix(words ^ mix(place * np.uint64(2 * k + 3))), bounds[full])
            row, item = shingles(words, bounds)
            _, at, weight = np.unique(mix(item ^ mix(row.astype(np.uint64))), return_index=True, return_counts=True)
            slots = bag_signatures(row[at], item[at], weight, count, BANDS * BAND_SLOTS)[full]
            bands = np.zeros((len(full), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for k in range(BAND_SLOTS):
                bands = mix(bands + slots.view(np.uint64).reshape(-1, BANDS, BAND_SLOTS)[:, :, k])
            ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id"), sums[0].view(np.int64), sums[1].view(np.int64), pa.ListArray.from_arrays(ends, bands.ravel().view(np.int64)),
            ], names=["doc_id", "sum_1", "sum_2", "bands"])


def _similarities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weighted Jaccard similarity of the shingles of both texts of each pair."""
    for batch in batches:
        for pairs, words, bounds in blocks(batch, "words"):
            (_, others, other_bounds), = blocks(pairs, "centre_words", 1 << 62)
            (row, item), (other_row, other_item) = shingles(words, bounds), shingles(others, other_bounds)
            row, item = np.concatenate([row, other_row]), np.concatenate([item, other_item])
            side = np.arange(len(row)) >= len(row) - len(other_row)
            _, at, group = np.unique(mix(item ^ mix(row.astype(np.uint64))), return_index=True, return_inverse=True)
            left, right = np.bincount(group[~side], minlength=len(at)), np.bincount(group[side], minlength=len(at))
            shared = np.bincount(row[at], np.minimum(left, right), len(pairs))
            total = np.bincount(row[at], np.maximum(left, right), len(pairs))
            yield pa.RecordBatch.from_arrays([pairs.column("doc_id"), pairs.column("centre"), shared / np.maximum(total, 1)], names=["doc_id", "centre", "similarity"])


def _links(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose texts are similar enough."""
    both = pairs.join(texts, "doc_id").join(texts.select(F.col("doc_id").alias("centre"), F.col("text").alias("centre_text")), "centre")
    hashed = both.select("doc_id", "centre", word_hashes(F.col("text")).alias("words"), word_hashes(F.col("centre_text")).alias("centre_words"))
    found = hashed.mapInArrow(_similarities, "doc_id long, centre long, similarity double")
    return found.where(F.col("similarity") >= similarity - 1e-12).select("doc_id", "centre")


def _members(firsts: DataFrame) -> DataFrame:
    """Each document of each bucket of two or more, with the bucket's ``centre``, its member with the most neighbours.

    ``fine`` is equal for members that also agree in the next band.
    """
    following = F.concat(F.slice("bands", 2, BANDS - 1), F.slice("bands", 1, 1))
    banded = firsts.select(F.col("first_id").alias("doc_id"), F.inline(F.arrays_zip(F.col("bands").alias("band"), following.alias("fine"))))
    crowded = banded.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stored(banded.join(crowded, "band"))
    neighbours = members.groupBy("doc_id").agg(F.sum("size").alias("neighbours"))
    centre = F.max_by("doc_id", F.struct("neighbours", F.negate("doc_id"))).alias("centre")
    return stored(members.join(members.join(neighbours, "doc_id").groupBy("band").agg(centre), "band"))


def _second_pairs(members: DataFrame, links: DataFrame) -> DataFrame:
    """Pairs to compare in buckets where some members do not resemble the centre."""
    near = F.col("linked").isNotNull() | (F.col("doc_id") == F.col("centre"))
    flagged = stored(members.join(links.withColumn("linked", F.lit(True)), ["doc_id", "centre"], "left").withColumn("near", near))
    member, order = F.struct("doc_id", "near"), F.struct(F.xxhash64("band", "doc_id"), "doc_id")
    two = F.array(F.max_by(member, order), F.min_by(member, order)).alias("others")
    by_band = flagged.groupBy("band").agg(two, F.bool_and("near").alias("alike")).where("not alike").drop("alike")
    by_fine = flagged.groupBy("band", "fine").agg(F.array(F.max_by(member, order)).alias("others"), F.bool_and("near").alias("alike")).where("not alike").drop("alike")
    columns = ["doc_id", "centre", "near", F.explode("others").alias("other")]
    met = flagged.join(by_band, "band").select(columns).union(flagged.join(by_fine, ["band", "fine"]).select(columns))
    # The centre has met everyone, and two that resemble it are in one class.
    new = met.where("doc_id <> other.doc_id and doc_id <> centre and other.doc_id <> centre and not (near and other.near)")
    return new.select(F.greatest("doc_id", "other.doc_id").alias("doc_id"), F.least("doc_id", "other.doc_id").alias("centre")).distinct()


def _numbered(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every shingle, where repeats within a row have hashes of their own."""
    row, item = shingles(words, bounds)
    order = np.lexsort((item, row))
    row, item = row[order], item[order]
    first = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (item[1:] != item[:-1]))[: len(row)])
    repeat = np.arange(len(row)) - np.repeat(first, np.diff(np.append(first, len(row))))
    return row, mix(item + _STEP * repeat.astype(np.uint64))


def _counter(item: np.ndarray) -> np.ndarray:
    return (item % np.uint64(COUNTERS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for _, words, bounds in blocks(batch, "words"):
            counts += np.bincount(_counter(_numbered(words, bounds)[1]), minlength=COUNTERS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["counter", "n"])


def first_shingles(words: np.ndarray, bounds: np.ndarray, counts: np.ndarray, similarity: float) -> tuple[np.ndarray, ...]:
    """The rarest shingles of each row: its number, their hashes, places and number in all, and whether they are leading.

    Of two similar rows, the first shingle they share is among these in both,
    and leading in the one with fewer shingles.
    """
    row, item = _numbered(words, bounds)
    order = np.lexsort((item, counts[_counter(item)], row))
    row, item = row[order], item[order]
    sizes = np.bincount(row, minlength=len(bounds) - 1)
    place, size = np.arange(len(row)) - (np.cumsum(sizes) - sizes)[row], sizes[row]
    at = np.flatnonzero(place <= size - np.ceil(similarity * size - 1e-6))
    leading = place <= size - np.ceil(2 * similarity / (1 + similarity) * size - 1e-6)
    return row[at], item[at], place[at], size[at], leading[at]


def _remaining_pairs(members: DataFrame, classes: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """All pairs from different classes that can be similar enough, among the members of buckets that hold several classes."""
    named = members.join(classes, "doc_id", "left").select("band", "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
    # Buckets of up to three members have been compared in full.
    mixed = named.groupBy("band").agg(F.count(F.lit(1)).alias("size"), F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("size > 3 and low <> high")
    searched = named.join(mixed.select("band"), "band", "left_semi").select("doc_id", "class_id").distinct()
    hashed = stored(texts.join(searched, "doc_id").select("doc_id", "class_id", word_hashes(F.col("text")).alias("words")))
    table = hashed.select("words").mapInArrow(_count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[table["counter"].to_numpy()] = table["n"].to_numpy()
    shared = members.sparkSession.sparkContext.broadcast(counts)

    def firsts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words, bounds in blocks(batch, "words"):
                row, item, place, size, leading = first_shingles(words, bounds, shared.value, similarity)
                yield pa.RecordBatch.from_arrays([
                    pa.array(item.view(np.int64)), rows.column("doc_id").take(pa.array(row)), rows.column("class_id").take(pa.array(row)),
                    pa.array(place), pa.array(size), pa.array(leading),
                ], names=["item", "doc_id", "class_id", "place", "size", "leading"])

    found = stored(hashed.mapInArrow(firsts, "item long, doc_id long, class_id long, place long, size long, leading boolean"))
    # In each pair one is not of the class that most texts with the shingle belong to.
    by_class = found.groupBy("item", "class_id").agg(F.count(F.lit(1)).alias("n"))
    main = by_class.groupBy("item").agg(F.max(F.struct("n", "class_id")).alias("most"), F.count(F.lit(1)).alias("classes")).where("classes > 1")
    met = stored(found.join(main.select("item", F.col("most.class_id").alias("main")), "item"))
    a, b = met.where("class_id <> main").alias("a"), met.alias("b")
    can_reach = (F.least(F.expr("a.size - a.place"), F.expr("b.size - b.place")) * (1 + similarity)) >= similarity * F.expr("a.size + b.size") - 1e-6
    leads = F.expr("(a.leading and a.size <= b.size) or (b.leading and b.size <= a.size)")
    pairs = a.join(b, (F.col("a.item") == F.col("b.item")) & (F.col("a.class_id") != F.col("b.class_id")) & leads & can_reach)
    return pairs.select(F.greatest("a.doc_id", "b.doc_id").alias("doc_id"), F.least("a.doc_id", "b.doc_id").alias("centre")).distinct()


def _classes(links: DataFrame) -> DataFrame:
    return connected_components(links, "doc_id", "centre").select(F.col("node").alias("doc_id"), F.col("component").alias("class_id"))


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id among its near duplicates, once for every document."""
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(
        docs.select("doc_id", word_hashes(F.col("text")).alias("words")).mapInArrow(_sign, "doc_id long, sum_1 long, sum_2 long, bands array<long>")
    )
    worded = signed.where(F.size("bands") > 0)
    # Equal texts have equal bands.
    firsts = stored(worded.groupBy("sum_1", "sum_2").agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands")))
    members = _members(firsts)
    texts = stored(docs.join(members.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    links = stored(_links(members.where("doc_id <> centre").select("doc_id", "centre").distinct(), texts, similarity))
    links = stored(links.union(_links(_second_pairs(members, links), texts, similarity)))
    rest = stored(_links(_remaining_pairs(members, _classes(links), texts, similarity), texts, similarity))
    classes = _classes(links.union(rest)).withColumnRenamed("doc_id", "first_id")

    named = firsts.join(classes, "first_id", "left").select("sum_1", "sum_2", F.coalesce("class_id", "first_id").alias("class_id"))
    copies = worded.join(named, ["sum_1", "sum_2"]).select("doc_id", "class_id")
    blank = signed.where(F.size("bands") == 0).select("doc_id", F.col("doc_id").alias("class_id"))
    return copies.union(blank).distinct()


def one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row of each document that has no near duplicate with a smaller ``doc_id`` in its class."""
    dropped = unused_name(docs, "dropped")
    later = near_duplicate_classes(docs, similarity).where("doc_id <> class_id").select(F.col("doc_id").alias(dropped))
    left = docs.join(later, F.col("doc_id") == F.col(dropped), "left_anti")
    # Only rows whose id occurs again are compared by their texts.
    again = docs.groupBy(F.col("doc_id").alias(dropped)).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(dropped)
    same = F.col("doc_id") == F.col(dropped)
    return left.join(again, same, "left_anti").union(left.join(again, same, "left_semi").dropDuplicates(["doc_id", "text"]))
