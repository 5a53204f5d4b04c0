"""Deal a table into shards of nearly equal size without separating rows that belong together.

Rows of one group stay together.  Groups stand in the order of their hashes,
and each shard takes a stretch of them, so a shard is told by comparing a hash
with a few cuts.  The cuts make the largest shard as small as any such cuts
can: a binary search over its size fills shard after shard up to that size and
sees whether they hold everything.

The search needs no list of all groups.  It starts with the sizes of
``2 ** FIRST_BITS`` ranges of hashes, once as if a cut could fall anywhere in a
range and once as if only between ranges.  While the two answers differ, the
few ranges in which a cut may fall are split up by further bits of the hash.
So what the driver holds depends on the number of shards, not on that of rows.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sales_signals.llm.frames import unused_name
from sales_signals.plans.checkpoints import stored

#: Bits of the hash that tell the first ranges apart, and by how many more a range is split.
FIRST_BITS, MORE_BITS = 14, 8
#: Rows numbered together are at most ``2 ** BLOCK_BITS`` neighbours of one task.
BLOCK_BITS = 12


class Range(NamedTuple):
    """Groups whose hashes share their first ``bits``; ``low`` is the smallest such hash."""

    low: int
    bits: int
    size: int
    groups: int
    largest: int


def _ranges(groups: DataFrame, bits: int) -> list[Range]:
    found = groups.groupBy(F.shiftright("key", 64 - bits).alias("first")).agg(F.sum("size").alias("size"), F.count("*").alias("groups"), F.max("size").alias("largest"))
    return [Range(r["first"] << (64 - bits), bits, r["size"], r["groups"], r["largest"]) for r in found.collect()]


def _smallest(fits: Callable[[int], bool], low: int, high: int) -> int:
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


class _Line:
    """All ranges end to end, a place being the size of what stands before it."""

    def __init__(self, ranges: list[Range], shards: int):
        self.ranges, self.shards = sorted(ranges), shards
        self.starts = [0, *accumulate(r.size for r in self.ranges)]
        self.total = self.starts.pop()

    def fill(self, capacity: int, between: bool) -> list[int]:
        """Where full shards end; ``between`` allows cuts only between ranges, not within those of many groups."""
        ends = [0]
        while ends[-1] < self.total and len(ends) <= self.shards:
            end = min(ends[-1] + capacity, self.total)
            if end < self.total:
                at = bisect_right(self.starts, end) - 1
                end = self.starts[at] if between or self.ranges[at].groups == 1 else end
            ends.append(end)
        return ends

    def capacity(self, between: bool) -> int:
        """The least size with which the shards hold everything."""
        least = max(-(-self.total // self.shards), max((r.size if between else r.largest for r in self.ranges), default=0))
        return _smallest(lambda size: self.fill(size, between)[-1] == self.total, least, self.total)

    def unclear(self, low: int, high: int) -> list[Range]:
        """Ranges of many groups in which a cut may fall if shards hold ``low`` to ``high``."""
        found = set()
        for start, end in zip(self.fill(low, False)[1:], self.fill(high, False)[1:]):
            found.update(range(max(0, bisect_right(self.starts, start) - 1), bisect_left(self.starts, end)))
        return [r for r in (self.ranges[i] for i in found) if r.groups > 1]

    def cuts(self, capacity: int) -> list[int]:
        """Hashes at which the second and further shards begin, none above ``capacity`` and all as even as that allows."""
        earliest = [self.total]
        for _ in range(self.shards - 1):
            earliest.append([*self.starts, self.total][bisect_left(self.starts, earliest[-1] - capacity)])
        at, found = 0, []
        for left in range(self.shards, 1, -1):
            wanted = at + (self.total - at) / left
            latest = at + capacity
            near = bisect_left(self.starts, wanted)
            options = [p for p in self.starts[max(0, near - 1) : near + 1] if max(at, earliest[left - 1]) <= p <= latest]
            at = min(options, key=lambda p: abs(p - wanted)) if options else max(at, earliest[left - 1])
            place = bisect_left(self.starts, at)
            if place == len(self.ranges):
                break
            found.append(self.ranges[place].low)
        return found


def shard_cuts(groups: DataFrame, shards: int) -> list[int]:
    """The values of ``key`` (a hash, one row for each) at which new shards begin, given each one's ``size``."""
    ranges = _ranges(groups, FIRST_BITS)
    while True:
        line = _Line(ranges, shards)
        low, high = line.capacity(False), line.capacity(True)
        if low == high:
            return line.cuts(high)
        unclear = line.unclear(low, high)
        bits = min(r.bits for r in unclear)
        split = {r.low for r in unclear if r.bits == bits}
        inside = groups.where(F.shiftright("key", 64 - bits).isin([low >> (64 - bits) for low in split]))
        ranges = [r for r in ranges if r.bits != bits or r.low not in split] + _ranges(inside, min(64, bits + MORE_BITS))


def with_shards(rows: DataFrame, size: Column, group: Column, shards: int = 16) -> DataFrame:
    """All rows with one more column, their last: a struct of ``shard``, from 0, and ``slot``, the row's number there.

    Rows with equal values of ``group`` (null being one of them) share a
    shard; ``size`` is a whole number of at least 1.  Slots count from 0
    without gaps.  Copies of a row are rows of their own with a slot each; an
    empty table stays empty, and with few groups some shards may.  The column is named
    ``place``, lengthened if ``rows`` has that name.
    """
    key, row, weight = (unused_name(rows, name) for name in ("key_", "row_", "size_"))
    # Written once, so that each row keeps its number.
    keyed = stored(rows.withColumns({key: F.xxhash64(group), weight: size.cast("long"), row: F.monotonically_increasing_id()}))
    groups = stored(keyed.groupBy(F.col(key).alias("key")).agg(F.sum(weight).alias("size")))
    shard = F.lit(0)
    for cut in shard_cuts(groups, shards):
        shard += (F.col(key) >= cut).cast("int")
    block, number, before = (unused_name(rows, name) for name in ("block_", "number_", "before_"))
    dealt = keyed.withColumns({key: shard, block: F.shiftright(row, BLOCK_BITS)})
    counts = dealt.groupBy(block, key).agg(F.count("*").alias(number))
    earlier = Window.partitionBy(key).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(block, key, F.coalesce(F.sum(number).over(earlier), F.lit(0)).alias(before))
    numbered = dealt.withColumn(number, F.row_number().over(Window.partitionBy(block, key).orderBy(row)) - 1)
    place = F.struct(F.col(key).alias("shard"), (F.col(before) + F.col(number)).alias("slot"))
    return numbered.join(starts, [block, key]).withColumn(unused_name(rows, "place"), place).drop(key, row, weight, block, number, before)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard's rows to a folder ``shard=<number>`` of its own below ``path``, which must not exist."""
    shard = unused_name(sharded, "shard")
    sharded.withColumn(shard, F.col(sharded.columns[-1])["shard"]).write.partitionBy(shard).parquet(path)
