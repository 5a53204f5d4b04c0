"""Numpy helpers for sequences of 64-bit hashes that lie end to end in one array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one (the SplitMix64 finalizer)."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def rolling_hash(values: np.ndarray, width: int) -> np.ndarray:
    """Polynomial hash of every ``width`` consecutive values; empty if there are fewer."""
    count = len(values) - width + 1
    if count <= 0:
        return values[:0]
    out, have, part, span = None, 0, values, 1
    while True:
        shift = np.uint64(pow(_BASE, span, 1 << 64))
        if width & span:
            out = part[:count] if out is None else out * shift + part[have : have + count]
            have += span
        if 2 * span > width:
            return out
        part = part[:-span] * shift + part[span:]
        span *= 2


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values; empty if there are fewer."""
    if len(values) < width:
        return values[:0]
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def blocks(batch: pa.RecordBatch, column: str, size: int = 1 << 19) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows whose lists in ``column`` hold about ``size`` values together.

    Yields the rows, their values end to end as unsigned integers, and the
    bounds of each row's values (one more than there are rows).
    """
    lists = batch.column(column)
    bounds = lists.offsets.to_numpy().astype(np.int64)
    values = lists.values.to_numpy(zero_copy_only=False).view(np.uint64)
    at = 0
    while at < len(lists):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
        yield batch.slice(at, end - at), values[bounds[at] : bounds[end]], bounds[at : end + 1] - bounds[at]
        at = end
