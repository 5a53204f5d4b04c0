"""One-bit search against exact distances to all vectors."""

import numpy as np

from sales_signals.llm import nearest_neighbours


def test_finds_what_a_full_search_finds(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(8, 24))
    data = (centres[rng.integers(0, 8, 3000)] + 0.4 * rng.normal(size=(3000, 24))).astype(np.float32)
    data[100] = data[200] = data[300]
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [None] + [1.0] * 23), (5004, [float("inf")] * 24), (5005, [1.0]), (None, [1.0] * 24), (5006, []), rows[7]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(4)
    got = nearest_neighbours.nearest(frame, frame.where("vec_id % 100 = 0")).collect()
    found, exact = {}, data.astype(np.float64)
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == set(range(0, 3000, 100)) and all(len(x) == 10 for x in found.values())
    hits = 0
    for query, near in found.items():
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(3000), distance))[:10]
        hits += len(set(best.tolist()) & {i for i, _ in near})
        assert all(abs(score - distance[i]) < 1e-12 for i, score in near)
        assert near == sorted(near, key=lambda x: (x[1], x[0]))
    assert hits >= 0.99 * 10 * len(found)
    assert [i for i, _ in found[100]][:2] == [200, 300]


def test_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(0, [1.0, 2.0]), (1, [2.0, 2.0])], "vec_id long, embedding array<float>").selectExpr("*", "'x' as ids")
    assert [tuple(r) for r in nearest_neighbours.nearest(frame, frame.where("vec_id = 0")).collect()] == [(0, 1, 1, 1.0)]
    assert nearest_neighbours.nearest(frame.limit(0), frame).count() == 0
