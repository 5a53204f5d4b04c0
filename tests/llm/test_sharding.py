"""Shards against the best contiguous partition found by trying all cuts."""

import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from sales_signals.llm import sharding


def least_largest(sizes, shards):
    """The smallest possible size of the largest stretch, by trying every cut."""
    sums = [0]
    for s in sizes:
        sums.append(sums[-1] + s)

    @cache
    def best(end, parts):
        if parts == 1:
            return sums[end]
        return min((max(best(cut, parts - 1), sums[end] - sums[cut]) for cut in range(end + 1)), default=0)

    return best(len(sizes), shards)


@pytest.mark.parametrize("groups, shards, hot", [(0, 4, 0), (1, 3, 0), (5, 8, 0), (60, 7, 0), (90, 4, 300), (90, 16, 40)])
def test_largest_shard_is_smallest_possible(spark, monkeypatch, groups, shards, hot):
    monkeypatch.setattr(sharding, "FIRST_BITS", 3)
    monkeypatch.setattr(sharding, "MORE_BITS", 2)
    monkeypatch.setattr(sharding, "BLOCK_BITS", 3)
    rng = random.Random(groups + shards)
    rows = [(rng.choice([None, i]), f"group {i}" if i else None, rng.randrange(1, 50), "x") for i in range(groups) for _ in range(rng.randrange(1, 4))]
    rows += rows[:1] * hot
    frame = spark.createDataFrame(rows, "doc_id long, text string, Place int, key_ string")
    dealt = sharding.with_shards(frame, F.col("Place"), F.col("text"), shards)
    assert dealt.columns == ["doc_id", "text", "Place", "key_", "place_"]
    got = dealt.collect()
    assert Counter(tuple(r)[:4] for r in got) == Counter(rows)
    slots, shard_of = defaultdict(list), defaultdict(set)
    for r in got:
        slots[r.place_.shard].append(r.place_.slot)
        shard_of[r.text].add(r.place_.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shard_of.values()) and all(0 <= s < shards for s in slots)
    sizes = [r[1] for r in sorted(frame.groupBy(F.xxhash64("text")).agg(F.sum("Place")).collect())]
    filled = Counter()
    for r in got:
        filled[r.place_.shard] += r.Place
    assert max(filled.values(), default=0) == least_largest(sizes, shards)


def test_written_shards(spark, tmp_path):
    rows = spark.range(100).selectExpr("id as doc_id", "cast(id % 30 as string) as text")
    sharding.write_shards(sharding.with_shards(rows, F.lit(1), F.col("text"), 4), str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert back.count() == 100 and back.where("shard != place.shard").count() == 0 and back.select("shard").distinct().count() == 4
