"""How far two places of a word sequence read alike, answered for many pairs of places at once.

Only suffixes that start at sampled places are sorted.  The sample repeats
every ``PERIOD`` words and is a difference cover: from any two places, some
common step of fewer than ``PERIOD`` words leads to two sampled ones.  A
question is therefore settled by comparing those few words and, if they all
agree, by the shortest common prefix between two neighbours in sorted order,
which a table of range minima holds.
"""

from __future__ import annotations

import numpy as np

#: Sampled places in each stretch of PERIOD words; their differences take every value below PERIOD.
PERIOD, COVER = 21, np.array([0, 1, 4, 14, 16])

_IN_COVER = np.isin(np.arange(PERIOD), COVER)
#: Common step from two places, given by their remainders, to sampled ones.
_STEP = np.array([[next(d for d in range(PERIOD) if _IN_COVER[(i + d) % PERIOD] and _IN_COVER[(j + d) % PERIOD]) for j in range(PERIOD)] for i in range(PERIOD)])
_PLACE = np.cumsum(_IN_COVER) - 1


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """The rank of each key among the distinct ones, and how many those are."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.concatenate([[0], np.cumsum(sorted_keys[1:] != sorted_keys[:-1])])
    return ranks, int(ranks[order[-1]]) + 1


class CommonPrefixes:
    """Answers for one sequence of whole numbers from 1, whose last occurs nowhere else in it."""

    def __init__(self, words: np.ndarray):
        self.words = np.concatenate([words, np.zeros(2 * PERIOD, words.dtype)])
        sampled = (np.arange(0, len(words), PERIOD)[:, None] + COVER).ravel()
        sampled = sampled[sampled < len(words)]
        # Words as big-endian bytes, so that comparing bytes compares the next PERIOD words in turn.
        windows = np.lib.stride_tricks.sliding_window_view(self.words.astype(">u4"), PERIOD)
        rank, distinct = _ranks(np.ascontiguousarray(windows[sampled]).view(f"S{4 * PERIOD}").ravel())
        levels = [rank]  # by the first PERIOD words, then by twice as many each time
        while distinct < len(sampled):
            later = np.zeros(len(rank), np.int64)
            ahead = len(COVER) << (len(levels) - 1)
            later[:-ahead] = rank[ahead:] + 1
            rank, distinct = _ranks(rank * (len(sampled) + 1) + later)
            levels.append(rank)
        order = np.argsort(rank, kind="stable")
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        self._range_minima(self._between_neighbours(order, levels, sampled))

    def _between_neighbours(self, order: np.ndarray, levels: list[np.ndarray], sampled: np.ndarray) -> np.ndarray:
        """Common prefix of each two neighbours in sorted order."""
        a, b = order[:-1].copy(), order[1:].copy()
        shared = np.zeros(len(a), np.int64)
        for k in reversed(range(len(levels))):
            same = np.flatnonzero(levels[k][a] == levels[k][b])
            # Of two equal stretches neither holds the last word, so there are places after them.
            shared[same] += PERIOD << k
            a[same] += len(COVER) << k
            b[same] += len(COVER) << k
        return shared + self._first_words(sampled[a], sampled[b], np.full(len(a), PERIOD))

    def _first_words(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many words agree before the first difference, counted up to ``most``."""
        agree, open_ = np.zeros(len(i), np.int64), np.flatnonzero(most > 0)
        for k in range(1, PERIOD + 1):
            open_ = open_[self.words[i[open_] + k - 1] == self.words[j[open_] + k - 1]]
            if not len(open_):
                break
            agree[open_] = k
            open_ = open_[most[open_] > k]
        return agree

    def _range_minima(self, values: np.ndarray) -> None:
        rows = [values]
        while 2 << (len(rows) - 1) <= len(values):
            half = 1 << (len(rows) - 1)
            row = rows[-1].copy()
            np.minimum(row[:-half], row[half:], out=row[:-half])
            rows.append(row)
        self.minima = np.stack(rows)

    def lengths(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Length of the common prefix of the suffixes at each ``i`` and ``j``, which must differ."""
        step = _STEP[i % PERIOD, j % PERIOD]
        length = self._first_words(i, j, step)
        on = np.flatnonzero(length == step)
        places = ((x[on] + step[on]) for x in (i, j))
        a, b = (self.rank[x // PERIOD * len(COVER) + _PLACE[x % PERIOD]] for x in places)
        low, high = np.minimum(a, b), np.maximum(a, b)
        row = np.frexp((high - low).astype(np.float64))[1] - 1
        length[on] += np.minimum(self.minima[row, low], self.minima[row, high - (1 << row)])
        return length
