"""Longest common extensions of any two places in a sequence, by a difference cover.

The offsets of a difference cover modulo a period hold every difference modulo that
period. So from any two places, a step shorter than the period leads to two
places that are both sampled. Only the suffixes at sampled places are sorted, a
fifth of all. A query compares single values on the way to the sampled places
and reads the rest from a table of range minima over neighbouring suffixes.
"""

from __future__ import annotations

import numpy as np

PERIOD = 31
# Every number below 31 is the difference, modulo 31, of two of these.
COVER = np.array([0, 1, 3, 8, 12, 18])


def _steps() -> np.ndarray:
    """The longest step shorter than the period from residues (a, b) to two residues of the cover."""
    member = np.isin(np.arange(2 * PERIOD) % PERIOD, COVER)
    steps = np.zeros((PERIOD, PERIOD), np.int64)
    for a in range(PERIOD):
        for b in range(PERIOD):
            steps[a, b] = np.flatnonzero(member[a:a + PERIOD] & member[b:b + PERIOD])[-1]
    return steps


_STEPS = _steps()
# Place of a residue in the cover.
_INDEX = np.searchsorted(COVER, np.arange(PERIOD))


def _ranks(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    held = keys[order]
    fresh = np.zeros(len(keys), np.int64)
    fresh[1:] = held[1:] != held[:-1]
    out = np.empty(len(keys), np.int64)
    out[order] = np.cumsum(fresh)
    return out


class CommonPrefixes:
    """Common prefixes of the suffixes of ``values``, non-negative integers.

    The last value must occur nowhere else, so that no suffix starts another.
    """

    def __init__(self, values: np.ndarray):
        self.n = len(values)
        self.values = np.concatenate([values, np.full(2 * PERIOD, -1, values.dtype)])
        self._built = False

    def _build(self) -> None:
        """Sort the sampled suffixes and fill the table of range minima."""
        blocks = -(-self.n // PERIOD)
        at = (np.arange(blocks)[:, None] * PERIOD + COVER[None, :]).ravel()
        at = at[at < self.n]
        m = len(at)
        # Big-endian bytes compare like the values themselves.
        window = np.lib.stride_tricks.sliding_window_view((self.values + 1).astype(">u4"), PERIOD)[at]
        rank = _ranks(np.ascontiguousarray(window).view(f"V{4 * PERIOD}").ravel())
        levels, reach = [rank], len(COVER)
        while rank.max() < m - 1:
            # The sampled place one period on is len(COVER) samples on.
            after = np.zeros(m, np.int64)
            after[:max(0, m - reach)] = rank[reach:] + 1
            rank = _ranks(rank * (m + 1) + after)
            levels.append(rank)
            reach *= 2
        order = np.argsort(rank)
        a, b = order[:-1], order[1:]
        common = np.zeros(m - 1, np.int64)
        for k in range(len(levels) - 1, -1, -1):
            step = len(COVER) << k
            inside = np.flatnonzero((a < m) & (b < m))
            same = inside[levels[k][a[inside]] == levels[k][b[inside]]]
            a, b = a.copy(), b.copy()
            a[same] += step
            b[same] += step
            common[same] += PERIOD << k
        common += self._compare(at[order[:-1]] + common, at[order[1:]] + common, np.full(m - 1, PERIOD))
        self.rank = rank
        self.minima = [common.astype(np.int32)]
        while 2 << len(self.minima) - 1 <= len(common):
            last, half = self.minima[-1], 1 << len(self.minima) - 1
            self.minima.append(np.minimum(last[:-half], last[half:]))
        self._built = True

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Number of equal values from ``a`` and ``b`` on, up to ``most``."""
        out = np.zeros(len(a), np.int64)
        left = np.flatnonzero(most > 0)
        for step in range(PERIOD):
            left = left[(self.values[a[left] + step] == self.values[b[left] + step]) & (most[left] > step)]
            if not len(left):
                break
            out[left] = step + 1
        return out

    def length(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common prefix of the suffixes at each two different places."""
        step = _STEPS[a % PERIOD, b % PERIOD]
        out = self._compare(a, b, step)
        far = np.flatnonzero(out == step)
        if len(far):
            if not self._built:
                self._build()
            at = [x[far] + step[far] for x in (a, b)]
            first, second = (self.rank[x // PERIOD * len(COVER) + _INDEX[x % PERIOD]] for x in at)
            low, high = np.minimum(first, second), np.maximum(first, second)
            level = np.frexp((high - low).astype(np.float64))[1] - 1
            for k in np.unique(level):
                of = level == k
                found = np.minimum(self.minima[k][low[of]], self.minima[k][high[of] - (1 << k)])
                out[far[of]] += found
        return out
