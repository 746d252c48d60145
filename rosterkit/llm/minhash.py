"""MinHash sketches of word-shingle sets by one-permutation hashing.

One hash of each shingle serves all bins: its top bits choose the bin and the
smallest hash in each bin is the bin's value. Bins that stay empty borrow the
value of another bin, drawn anew for each bin and attempt (optimal
densification), so even short texts fill every bin without a bias.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from rosterkit.llm.arrow import mixed, runs, sequence_hashes, span_hashes, utf8

BIN_BITS = 7
BINS = 1 << BIN_BITS
BANDS, ROWS = 25, 5

# White space of ASCII; every other byte belongs to a word.
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

_EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - BIN_BITS)
_DONORS = np.random.default_rng(41).integers(0, BINS, (4096, BINS))
_BAND_SEEDS = mixed(np.arange(1, BANDS + 1, dtype=np.uint64))


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``words`` words.

    A text of fewer words has one shingle, all its words; a text without
    words, empty or null, has none.
    """
    data, offsets = utf8(column)
    starts, ends, first = runs(~SPACES[data], offsets)
    hashes = span_hashes(data, starts, ends)
    shingles = sequence_hashes(hashes, words)
    found = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= words:
            found.append(np.unique(shingles[a : b - words + 1]))
        else:
            found.append(sequence_hashes(hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64))
    return found


def signature(shingles: np.ndarray) -> np.ndarray:
    """One value per bin for a sorted, non-empty set of hashes."""
    at = np.minimum(np.searchsorted(shingles, _EDGES), len(shingles) - 1)
    values = shingles[at]
    full = (values >> np.uint64(64 - BIN_BITS)) == np.arange(BINS, dtype=np.uint64)
    empty = np.flatnonzero(~full)
    attempt = 0
    while len(empty):
        donor = _DONORS[attempt % len(_DONORS), empty]
        fits = full[donor]
        values[empty[fits]] = values[donor[fits]]
        empty = empty[~fits]
        attempt += 1
    return values


def band_keys(values: np.ndarray) -> np.ndarray:
    """A 64-bit key per band of ``ROWS`` bins; equal only where all of them are."""
    rows = values[: BANDS * ROWS].reshape(BANDS, ROWS)
    key = _BAND_SEEDS.copy()
    for k in range(ROWS):
        key = mixed(key ^ rows[:, k])
    return key


def set_key(shingles: np.ndarray) -> bytes:
    """A 128-bit key of a sorted set."""
    place = mixed(np.arange(len(shingles), dtype=np.uint64))
    both = mixed(shingles ^ place), mixed(shingles + place)
    return b"".join(int(x.sum(dtype=np.uint64)).to_bytes(8, "little") for x in both)
