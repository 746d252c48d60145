"""Wavelet matrices: token sequences as bit planes that answer queries in place."""

from __future__ import annotations

import numpy as np

# Bits between two stored ranks.
STEP = 512


class WaveletMatrix:
    """A sequence of ids as one bit plane per bit, the highest first.

    Each plane holds one bit of every id; below it the ids are ordered by that
    bit, zeros first, each side in its old order. Stored ranks make
    :meth:`access`, :meth:`rank` and :meth:`select` cost a few steps per plane,
    whatever the length.
    """

    def __init__(self, length: int, planes: list[bytes]) -> None:
        self.length, self.planes = length, [np.frombuffer(p, np.uint8) for p in planes]
        self._ranks: list[np.ndarray] | None = None

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        values = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        planes = []
        for level in range(bits - 1, -1, -1):
            bit = (values >> level) & 1
            planes.append(np.packbits(bit.view(np.uint8)[:: bit.itemsize]).tobytes())
            high = bit.astype(bool)
            values = np.concatenate([values[~high], values[high]])
        return cls(len(ids), planes)

    def ids(self) -> np.ndarray:
        """The whole sequence, rebuilt from the lowest plane up."""
        bits = len(self.planes)
        values = np.zeros(self.length, np.uint16 if bits <= 16 else np.uint32)
        for level, plane in enumerate(reversed(self.planes)):
            high = np.unpackbits(plane, count=self.length).view(bool)
            zeros = self.length - np.count_nonzero(high)
            above = np.empty_like(values)
            above[~high] = values[:zeros]
            above[high] = values[zeros:] | (1 << level)
            values = above
        return values.astype(np.uint32)

    @property
    def ranks(self) -> list[np.ndarray]:
        """Ones before every ``STEP``-th bit of each plane, and in the whole plane."""
        if self._ranks is None:
            self._ranks = []
            for plane in self.planes:
                ones = np.add.reduceat(np.bitwise_count(plane), np.arange(0, len(plane), STEP // 8))
                self._ranks.append(np.concatenate([[0], np.cumsum(ones, dtype=np.int64)]))
        return self._ranks

    def _ones(self, level: int, stop: int) -> int:
        block = stop // STEP
        tail = self.planes[level][block * STEP // 8 : -(-stop // 8)]
        inside = np.unpackbits(tail)[: stop - block * STEP]
        return int(self.ranks[level][block]) + int(inside.sum())

    def _zeros(self, level: int) -> int:
        return self.length - int(self.ranks[level][-1])

    def access(self, position: int) -> int:
        """The id at ``position``."""
        value = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[position >> 3]) >> (7 - (position & 7)) & 1
            ones = self._ones(level, position)
            position = self._zeros(level) + ones if bit else position - ones
            value = value << 1 | bit
        return value

    def _span(self, value: int, stop: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` before ``stop`` lie below all planes."""
        start = 0
        for level in range(len(self.planes)):
            first, last = self._ones(level, start), self._ones(level, stop)
            if value >> (len(self.planes) - 1 - level) & 1:
                start, stop = self._zeros(level) + first, self._zeros(level) + last
            else:
                start, stop = start - first, stop - last
        return start, stop

    def rank(self, value: int, stop: int) -> int:
        """Occurrences of ``value`` before position ``stop``."""
        if not self.length or value >> len(self.planes):
            return 0
        start, stop = self._span(value, stop)
        return stop - start

    def select(self, value: int, k: int) -> int:
        """Position of the occurrence of ``value`` with ``k`` others before it."""
        low, high = 0, self.length
        while low < high:
            middle = (low + high) // 2
            if self.rank(value, middle + 1) > k:
                high = middle
            else:
                low = middle + 1
        return low
