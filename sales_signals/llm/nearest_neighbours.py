"""Nearest neighbours by randomly rotated one-bit codes.

Each vector, less the centre of the data, is turned by a random rotation and
kept as the signs of its coordinates.  With two numbers beside it, its length
and how far the signs point its way, such a code gives an unbiased estimate of
the inner product with any query, and a bound on the estimate's error.  Only
vectors whose smallest possible distance is within the largest possible
distance of the current best are then compared exactly.

Vectors and queries are packed into blocks, and each block of queries meets
each block of vectors in one task, which returns its best matches only.
Vectors that are null, zero, of another length than most, or hold a null or
non-finite component take no part.  Repeated rows count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sales_signals.plans.checkpoints import stored

#: Bits of a code for each dimension of the vectors; more bits narrow the error.
BITS_PER_DIMENSION = 4
#: Standard errors that the error bound allows for.
ERROR_WIDTH = 3.0
#: Vectors in a block, queries in a block, and sampled vectors whose mean is the centre.
BLOCK_VECTORS, BLOCK_QUERIES, CENTRE_SAMPLE = 8192, 1024, 10_000

_BLOCK = "ids binary, vectors binary, codes binary, lengths binary, leanings binary"


def rotation(dimensions: int, bits: int, seed: int = 7) -> np.ndarray:
    """``dimensions`` orthogonal directions, at random, in a space of ``bits`` dimensions."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, dimensions)))[0].T


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _matrix(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a batch, each id once."""
    ids, first = np.unique(batch.column("id").to_numpy(), return_index=True)
    return ids, batch.column("vector").flatten().to_numpy().reshape(len(batch), -1)[first]


def _encode(vectors: np.ndarray, centre: np.ndarray, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, distance to the centre, and cosine between each vector and its signs."""
    away = vectors - centre
    length = np.linalg.norm(away, axis=1)
    unit = away / np.maximum(length, 1e-300)[:, None] @ turned
    return np.packbits(unit > 0, axis=1), length, np.abs(unit).sum(axis=1) / np.sqrt(turned.shape[1])


def _search(vectors: dict[str, np.ndarray], queries: np.ndarray, query_ids: np.ndarray, centre: np.ndarray, turned: np.ndarray, count: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Indices and exact distances of the nearest vectors of a block, for each query."""
    bits = turned.shape[1]
    signs = np.unpackbits(vectors["codes"], axis=1, count=bits).astype(np.float32) * 2 - 1
    away = queries - centre
    lean = np.maximum(vectors["leanings"], 1e-9)[:, None]
    scale = 2 * vectors["lengths"][:, None] * np.linalg.norm(away, axis=1)
    inner = 2 * vectors["lengths"][:, None] * (signs @ (away @ turned).astype(np.float32).T) / np.sqrt(bits) / lean
    error = scale * np.sqrt(np.maximum(1 - lean**2, 0)) / lean * ERROR_WIDTH / np.sqrt(bits - 1) + 1e-5 * scale
    square = vectors["lengths"][:, None] ** 2 + (away**2).sum(axis=1) - inner
    own = vectors["ids"][:, None] == query_ids
    farthest = np.where(own, np.inf, square + error)
    kept = min(count, len(farthest)) - 1
    near = (square - error <= np.partition(farthest, kept, axis=0)[kept]) & ~own
    found = []
    for i, query in enumerate(queries):
        at = np.flatnonzero(near[:, i])
        distance = np.sqrt(((vectors["vectors"][at] - query) ** 2).sum(axis=1))
        best = np.lexsort((vectors["ids"][at], distance))[:count]
        found.append((at[best], distance[best]))
    return found


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 10) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean distance, nearest first.

    Both tables have ``vec_id`` and ``embedding``.  A query does not find the
    vector with its own id; ties go to the smaller id.
    """
    def clean(df: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        return df.where(F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long").alias("id"), vector.alias("vector")).where(_usable(F.col("vector")))

    schema = "query_id long, rank int, vec_id long, score double"
    vectors, queries = clean(vectors), clean(queries)
    sizes = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size = sizes["size"]
    vectors, queries = (df.where(F.size("vector") == size) for df in (vectors, queries))
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(CENTRE_SAMPLE).select("vector").toArrow()
    centre = sample.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, size).mean(axis=0)
    turned = rotation(size, BITS_PER_DIMENSION * size)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_VECTORS):
                ids, rows = _matrix(batch.slice(at, BLOCK_VECTORS))
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (ids, rows, *_encode(rows, centre, turned))], names=["ids", "vectors", "codes", "lengths", "leanings"])

    def pack_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_QUERIES):
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in _matrix(batch.slice(at, BLOCK_QUERIES))], names=["query_ids", "queries"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"ids": np.int64, "vectors": np.float64, "codes": np.uint8, "lengths": np.float64, "leanings": np.float64}
        for batch in batches:
            for row in range(len(batch)):
                read = lambda name, kind: np.frombuffer(batch.column(name)[row].as_buffer(), kind)
                block = {name: read(name, kind) for name, kind in kinds.items()}
                block["vectors"], block["codes"] = block["vectors"].reshape(-1, size), block["codes"].reshape(len(block["ids"]), -1)
                ids, wanted = read("query_ids", np.int64), read("queries", np.float64).reshape(-1, size)
                # A few queries at a time keep the table of estimates small.
                found = [x for at in range(0, len(ids), 64) for x in _search(block, wanted[at : at + 64], ids[at : at + 64], centre, turned, count)]
                yield pa.RecordBatch.from_arrays([
                    np.repeat(ids, [len(at) for at, _ in found]), block["ids"][np.concatenate([at for at, _ in found])], np.concatenate([d for _, d in found]),
                ], names=["query_id", "vec_id", "score"])

    # Not a join of rows: each pair is a block of vectors and a block of queries.
    pairs = stored(vectors.mapInArrow(pack, _BLOCK)).crossJoin(stored(queries.mapInArrow(pack_queries, "query_ids binary, queries binary")))
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score double").distinct()
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
