"""CRC-32 checksums of many byte strings at once, and of their concatenations."""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np

# Longer strings are few, and zlib reads them one by one.
SHORT = 64


def _one_byte(state: np.ndarray) -> np.ndarray:
    """The state after one more zero byte, by the reflected polynomial of CRC-32."""
    for _ in range(8):
        state = (state >> np.uint32(1)) ^ (np.uint32(0xEDB88320) * (state & np.uint32(1)))
    return state


_BYTES = np.arange(256, dtype=np.uint32)
_STEP = _one_byte(_BYTES)


def _moved(state: np.ndarray, tables: np.ndarray, which: np.ndarray | int = 0) -> np.ndarray:
    """``state`` moved on by the tables of the given numbers, a byte of it at a time."""
    parts = [tables[which, k, (state >> np.uint32(8 * k)) & np.uint32(255)] for k in range(4)]
    return parts[0] ^ parts[1] ^ parts[2] ^ parts[3]


@lru_cache(maxsize=4096)
def _zeros(length: int) -> np.ndarray:
    """Tables that move a checksum on by ``length`` zero bytes, for each of its bytes."""
    if length == 0:
        return np.stack([_BYTES << np.uint32(8 * k) for k in range(4)])
    if length == 1:
        return np.stack([_one_byte(_BYTES << np.uint32(8 * k)) for k in range(4)])
    half = _zeros(length // 2)
    twice = _moved(half, half[None])
    return _moved(twice, _zeros(1)[None]) if length % 2 else twice


def joined(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Checksums of ``a + b``, from those of ``a`` and of ``b`` and the length of ``b``."""
    lengths, which = np.unique(length, return_inverse=True)
    if not len(lengths):
        return np.zeros(0, np.uint32)
    return _moved(first, np.stack([_zeros(int(n)) for n in lengths]), which) ^ second


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The checksum of each span ``data[start:end]``."""
    state = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    lengths = ends - starts
    going = np.flatnonzero(lengths <= SHORT)
    place = 0
    while len(going := going[lengths[going] > place]):
        old = state[going]
        state[going] = _STEP[(old ^ data[starts[going] + place]) & np.uint32(255)] ^ (old >> np.uint32(8))
        place += 1
    state ^= np.uint32(0xFFFFFFFF)
    for k in np.flatnonzero(lengths > SHORT):
        state[k] = zlib.crc32(data[starts[k] : ends[k]])
    return state
