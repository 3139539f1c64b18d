"""Prefix hashes of a sequence, which compare any two of its spans at once.

The hash of a span is a polynomial in its items, taken from two entries of an
array of prefix sums. So equal spans are told in one step wherever they stand,
and how far two places of the sequence agree is found by binary search.
"""

from __future__ import annotations

import numpy as np

_PRIME = (1 << 31) - 1
# Two bases below the prime; both together give 62 bits.
_BASES = (1_103_515_245, 1_664_525_013)
_INVERSES = tuple(pow(b, -1, _PRIME) for b in _BASES)


def _reduced(values: np.ndarray) -> np.ndarray:
    prime = np.uint64(_PRIME)
    return values - values // prime * prime


class _Powers:
    """Powers of the bases and of their inverses, computed as far as they are needed."""

    def __init__(self) -> None:
        self.table = np.ones((4, 1), np.uint64)

    def upto(self, n: int) -> np.ndarray:
        while self.table.shape[1] < n:
            size = self.table.shape[1]
            step = np.array([[pow(b, size, _PRIME)] for b in (*_BASES, *_INVERSES)], np.uint64)
            self.table = np.concatenate([self.table, _reduced(self.table * step)], axis=1)
        return self.table[:, :n]


_powers = _Powers()


class SpanHashes:
    """Answers questions about spans of ``items``, which are numbers from 0 to 2**31 - 2."""

    def __init__(self, items: np.ndarray):
        self.size = len(items)
        powers = _powers.upto(self.size + 1)
        self.inverse = powers[2:]
        self.sums = np.zeros((2, self.size + 1), np.uint64)
        terms = _reduced((items.astype(np.uint64) + np.uint64(1)) * powers[:2, : self.size])
        self.sums[:, 1:] = _reduced(np.cumsum(terms, axis=1))

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """The hash of each span from ``starts`` up to ``ends``."""
        sums = self.sums[:, ends] + np.uint64(_PRIME) - self.sums[:, starts]
        high, low = _reduced(_reduced(sums) * self.inverse[:, starts])
        return high << np.uint64(31) | low

    def common_after(self, first: np.ndarray, second: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many items from ``first`` on equal those from ``second`` on, up to ``limit``."""
        return self._search(limit, lambda n: self.of(first, first + n) == self.of(second, second + n))

    def common_before(self, first: np.ndarray, second: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many items before ``first`` equal those before ``second``, up to ``limit``."""
        return self._search(limit, lambda n: self.of(first - n, first) == self.of(second - n, second))

    @staticmethod
    def _search(limit: np.ndarray, same) -> np.ndarray:
        low, high = np.zeros_like(limit), limit.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            equal = same(middle)
            low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
        return low
