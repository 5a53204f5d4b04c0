"""Score documents for quality with word vectors and a small network.

Words get vectors by random indexing: each word has a fixed sparse random
vector, and its word vector is the sum of those of the words found next to it
in all documents, labelled or not.  The sums are kept in a table of fixed size,
at two places for each word, so that words which share one still differ.
A document is described by the mean and the spread of its words' vectors.  Two
numpy layers turn this into a score, and a temperature fitted on documents the
layers have not seen makes the scores match the shares of good documents.

The network is fitted on at most ``SAMPLE_DOCUMENTS`` labelled documents, chosen
by a hash of their id; every document is scored on its whole text.  Null and
blank texts are scored like any other, as texts without known words; without
any labels every score is a half.  Repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_signals.llm.frames import word_hashes
from sales_signals.llm.sequences import blocks

SAMPLE_DOCUMENTS = 6000
#: Places in the table of word vectors; their length, and the entries set in a random vector.
WORDS, DIMENSIONS, ENTRIES = 1 << 16, 48, 6
HIDDEN, EPOCHS, BATCH, RATE, DECAY = 32, 60, 64, 0.003, 1e-4


@dataclass
class QualityModel:
    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float

    def score(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability that each text is good, for hashed words that lie end to end."""
        pooled = (pool(self.vectors, words, bounds) - self.mean) / self.spread
        return 1 / (1 + np.exp(-_forward(self.layers, pooled)[1] / self.temperature))


def _random_vectors() -> np.ndarray:
    rng = np.random.default_rng(11)
    index = np.zeros((WORDS, DIMENSIONS), np.float32)
    np.put_along_axis(index, rng.random((WORDS, DIMENSIONS)).argsort(axis=1)[:, :ENTRIES], rng.choice([-1.0, 1.0], (WORDS, ENTRIES)), axis=1)
    return index


def slots(words: np.ndarray) -> np.ndarray:
    """The two places of each hashed word in the table."""
    return np.stack([words % np.uint64(WORDS), (words >> np.uint64(32)) % np.uint64(WORDS)]).astype(np.int64)


def look_up(vectors: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The vector of each hashed word."""
    first, second = slots(words)
    return (vectors[first] + vectors[second]) / 2


def neighbour_sums(index: np.ndarray, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed words, and for each the sum of the random vectors of the words up to two places away."""
    known, word = np.unique(words, return_inverse=True)
    own_vectors = index[slots(known)].sum(axis=0)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    together = [text[k:] == text[:-k] for k in (1, 2)]
    sums = np.zeros((len(known), DIMENSIONS), np.int64)
    for d in range(DIMENSIONS):
        own = own_vectors[:, d][word]
        near = np.zeros(len(word))
        for k, same in zip((1, 2), together):
            near[k:] += own[:-k] * same
            near[:-k] += own[k:] * same
        sums[:, d] = np.bincount(word, near, len(known))
    return known, sums


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Random-indexing vectors of the words of all documents, of length one; words they lack have a zero vector."""
    index = docs.sparkSession.sparkContext.broadcast(_random_vectors())
    names = [f"d{d}" for d in range(DIMENSIONS)]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((WORDS, DIMENSIONS), np.int64)
        for batch in batches:
            for _, words, bounds in blocks(batch, "words"):
                known, sums = neighbour_sums(index.value, words, bounds)
                for places in slots(known):
                    np.add.at(total, places, sums)
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(total[used, d]) for d in range(DIMENSIONS))], names=["slot", *names])

    parts = docs.select(word_hashes(F.col("text")).alias("words")).mapInArrow(summed, ", ".join(f"{name} long" for name in ["slot", *names]))
    table = parts.groupBy("slot").agg(*(F.sum(name).alias(name) for name in names)).toArrow()  # at most WORDS rows
    vectors = np.zeros((WORDS, DIMENSIONS))
    vectors[table["slot"].to_numpy()] = np.stack([table[name].to_numpy() for name in names], axis=1)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)[:, None]).astype(np.float32)


def pool(vectors: np.ndarray, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mean and standard deviation of each text's word vectors, and the logarithm of its length."""
    count = np.diff(bounds)
    sums = np.zeros((2, len(count), DIMENSIONS))
    text = np.repeat(np.arange(len(count)), count)
    for at in range(0, len(words), 1 << 15):
        found, part = look_up(vectors, words[at : at + (1 << 15)]), text[at : at + (1 << 15)]
        first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        sums[0, part[first]] += np.add.reduceat(found, first)
        sums[1, part[first]] += np.add.reduceat(found * found, first)
    mean, square = sums / np.maximum(count, 1)[:, None]
    return np.concatenate([mean, np.sqrt(np.maximum(square - mean**2, 0)), np.log1p(count)[:, None]], axis=1)


def _forward(layers, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inner, offset, outer, last = layers
    hidden = np.maximum(pooled @ inner + offset, 0)
    return hidden, hidden @ outer + last


def _train(pooled: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Two layers fitted to 0 and 1 labels by Adam."""
    rng = np.random.default_rng(5)
    layers = [rng.normal(size=(pooled.shape[1], HIDDEN)) * (2 / pooled.shape[1]) ** 0.5, np.zeros(HIDDEN), rng.normal(size=HIDDEN) * HIDDEN**-0.5, 0.0]
    moments, step = [[0.0, 0.0] for _ in layers], 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(label))
        for at in range(0, len(order), BATCH):
            x, y = pooled[order[at : at + BATCH]], label[order[at : at + BATCH]]
            hidden, odds = _forward(layers, x)
            slope = (1 / (1 + np.exp(-odds)) - y) / len(y)
            back = slope[:, None] * layers[2] * (hidden > 0)
            step += 1
            for i, gradient in enumerate((x.T @ back + DECAY * layers[0], back.sum(axis=0), hidden.T @ slope + DECAY * layers[2], slope.sum())):
                m = moments[i]
                m[0], m[1] = 0.9 * m[0] + 0.1 * gradient, 0.999 * m[1] + 0.001 * gradient**2
                layers[i] = layers[i] - RATE * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8)
    return tuple(layers)


def _temperature(odds: np.ndarray, label: np.ndarray) -> float:
    """The divisor of the log odds under which the labels are most likely."""
    choices = np.geomspace(0.25, 8, 60)
    loss = [np.logaddexp(0, np.where(label == 1, -odds, odds) / t).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality") -> QualityModel:
    """Learn word vectors from all documents, and the network from those with a ``label`` of 0 or 1; a fifth of these only set the temperature."""
    wanted = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("double").alias("label"))
    # The ids are chosen first, so that only their texts are brought together.
    chosen = wanted.join(docs.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    vectors = word_vectors(docs)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def pooled_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words, bounds in blocks(batch, "words"):
                rest = pool(shared.value, words, bounds)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("label"), pa.FixedSizeListArray.from_arrays(rest.ravel(), rest.shape[1]).cast(pa.list_(pa.float64()))], names=["doc_id", "label", "pooled"])

    # Texts are pooled where they are; a short vector of each comes to the driver.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "label", word_hashes(F.col("text")).alias("words"))
    table = sample.mapInArrow(pooled_texts, f"doc_id {dict(docs.dtypes)['doc_id']}, label double, pooled array<double>").toArrow().sort_by("doc_id")
    size = 2 * DIMENSIONS + 1
    if not len(table):
        return QualityModel(vectors, np.zeros(size), np.ones(size), (np.zeros((size, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), 0.0), 1.0)
    target, pooled = table["label"].to_numpy(), table["pooled"].combine_chunks().flatten().to_numpy().reshape(-1, size)
    mean, spread = pooled.mean(axis=0), pooled.std(axis=0) + 1e-6
    pooled, unseen = (pooled - mean) / spread, np.arange(len(target)) % 5 == 4
    layers = _train(pooled[~unseen], target[~unseen])
    temperature = _temperature(_forward(layers, pooled[unseen])[1], target[unseen]) if unseen.any() else 1.0
    return QualityModel(vectors, mean, spread, layers, temperature)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every document: the probability that it is good."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of a fixed size, about 12 MB

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words, bounds in blocks(batch, "words"):
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), shared.value.score(words, bounds)], names=["doc_id", "score"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", word_hashes(F.col("text")).alias("words")).mapInArrow(scored, f"doc_id {kind}, score double")
