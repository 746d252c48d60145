"""Anchors: places that equal stretches of text agree on.

Every window of ``LENGTH`` bytes has one anchor, the least of the hashes of its
grams of ``GRAM`` bytes, the leftmost if several are equal. Equal windows have
equal anchors, whatever stands around them, so windows need only be compared
where their anchors' grams are equal. Windows side by side mostly share their
anchor; such a run of windows and the bytes under it is a stretch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from rosterkit.llm.arrow import POWERS, byte_values, counted_from, mixed

LENGTH, GRAM = 100, 32

# Bits that hold a place within one batch of texts; the rest hold a hash.
PLACE_BITS = 28

# Stretches whose windows are held at once.
RUNS_AT_ONCE = 4096


@dataclass
class Stretches:
    """Runs of windows with one anchor: ``count`` windows from ``start`` on,
    whose anchor lies ``place`` bytes after the start."""

    text: np.ndarray
    start: np.ndarray
    count: np.ndarray
    place: np.ndarray
    gram: np.ndarray
    whole: np.ndarray


def stretches(data: np.ndarray, offsets: np.ndarray) -> Stretches:
    """The stretches of texts that lie one after another in ``data``.

    ``gram`` is a hash of the anchor's gram; ``whole`` one of all bytes of the
    stretch and the anchor's place in it. Starts count from the text's start.
    Texts shorter than a window have none.
    """
    grams = len(data) - GRAM + 1
    if len(data) < LENGTH:
        none = np.zeros(0, np.int64)
        return Stretches(none, none, none, none, none, none)
    if len(data) >> PLACE_BITS:
        raise ValueError(f"a text is longer than {1 << PLACE_BITS} bytes")
    up, down = POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_values(False)[data] * up[:-1], out=sums[1:])
    hashes = mixed((sums[GRAM:] - sums[:-GRAM]) * down[:grams])
    low = np.uint64((1 << PLACE_BITS) - 1)
    least = (hashes & ~low) | np.arange(grams, dtype=np.uint64)
    # Least value of every run of LENGTH - GRAM + 1 grams, by doubling.
    width, span = LENGTH - GRAM + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    anchor = (least & low).astype(np.int64)

    begin = offsets[:-1][np.diff(offsets) >= LENGTH]
    ends = offsets[1:][np.diff(offsets) >= LENGTH] - LENGTH + 1
    new = np.ones(len(anchor), bool)
    new[1:] = anchor[1:] != anchor[:-1]
    new[begin] = True
    inside = np.zeros(len(anchor) + 1, np.int8)
    inside[begin] += 1
    np.subtract.at(inside, ends, 1)
    inside = np.cumsum(inside[:-1], dtype=np.int8).view(bool)
    start = np.flatnonzero(new & inside)
    text = np.searchsorted(offsets, start, "right") - 1
    stop = np.minimum(np.append(start[1:], len(anchor)), offsets[text + 1] - LENGTH + 1)
    at = anchor[start]
    whole = mixed((sums[stop + LENGTH - 1] - sums[start]) * down[start]) ^ mixed(
        ((at - start) << 20 | (stop - start)).astype(np.uint64)
    )
    return Stretches(
        text, start - offsets[text], stop - start, at - start,
        hashes[at].view(np.int64), whole.view(np.int64),
    )


def windows(data: np.ndarray, offsets: np.ndarray, runs: np.ndarray) -> Iterator[Stretches]:
    """Each window of some stretches as a stretch of its own, a few thousand stretches at once.

    ``runs`` has a row for each stretch: text, start, count, place and gram, in
    the order of the texts. A window's ``gram`` is a hash of all its bytes, and
    ``whole`` one of its anchor's gram and the anchor's place in it.
    """
    up, down = POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_values(False)[data] * up[:-1], out=sums[1:])
    for k in range(0, len(runs), RUNS_AT_ONCE):
        some = runs[k : k + RUNS_AT_ONCE]
        count = some[:, 2]
        inner = counted_from(count)
        text, start, _, place, gram = np.repeat(some, count, axis=0).T
        start, place = start + inner, place - inner
        at = start + offsets[text]
        own = mixed((sums[at + LENGTH] - sums[at]) * down[at])
        whole = mixed(gram.astype(np.uint64) ^ mixed(place.astype(np.uint64)))
        yield Stretches(text, start, np.ones(len(text), np.int64), place, own.view(np.int64), whole.view(np.int64))
