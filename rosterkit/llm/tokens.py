"""Token ids of whole texts by the ``tokenizers`` library.

Both supported kinds of tokenizer split a text before each run of white space
and encode the parts on their own, so a worker encodes each distinct part once
and looks the rest up by hash. Texts that may name a special token, such as
``<|endoftext|>``, are encoded whole, since the library finds those first.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rosterkit.llm import arrow

# A worker starts afresh once it remembers this many parts or ids, 40 MB at most.
MOST_PARTS, MOST_IDS = 1_000_000, 4_000_000
# Parts encoded at once; the library needs about a kilobyte for each.
AT_ONCE = 4096


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


# Kinds of bytes: other, space, first and further bytes of two-byte characters,
# then the printable ASCII kinds.
_SPACE, _LEAD, _TAIL, _LETTER, _DIGIT, _MARK = 1, 2, 3, 4, 5, 6
_KINDS = np.zeros(256, np.uint8)
_KINDS[33:127] = _MARK
_KINDS[48:58] = _DIGIT
_KINDS[65:91] = _KINDS[97:123] = _LETTER
_KINDS[[9, 10, 11, 12, 13, 32]] = _SPACE
_KINDS[128:192] = _TAIL
_KINDS[0xC3:0xE0] = _LEAD


def part_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts can be cut without changing their token ids.

    A part begins at each text, at each ASCII space that follows a character
    known not to be white space (an ASCII one, or one of two bytes outside
    U+0080-U+00BF), and at each ASCII punctuation mark after a basic letter.
    Other characters are rare and stay uncut.
    """
    kind = _KINDS[data]
    solid = kind >= _LETTER
    solid[1:] |= (kind[1:] == _TAIL) & (kind[:-1] == _LEAD)
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = ((kind[1:] == _SPACE) & solid[:-1]) | (
        (kind[1:] == _MARK) & (kind[:-1] == _LETTER)
    )
    cut[offsets[:-1]] = True
    return np.flatnonzero(cut[:-1])


class Encoder:
    """Encodes batches of texts, with the end id after each text."""

    def __init__(self, path: str, end_id: int) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        names = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        # What every special token begins with; None if there is none.
        self.marker = os.path.commonprefix(names) if names else None
        self.end_id = end_id
        self.forget()

    def forget(self) -> None:
        """Start with the end id as the only known part, at index 0."""
        self.known, self.index = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.first, self.count = np.zeros(1, np.int32), np.ones(1, np.int32)
        self.pool = np.array([self.end_id], np.uint32)

    def learn(self, hashes: np.ndarray, parts: list[str]) -> None:
        """Encode new parts; ``hashes`` are theirs, ascending."""
        ids, counts = [], []
        for k in range(0, len(parts), AT_ONCE):
            found = self.tokenizer.encode_batch_fast(parts[k : k + AT_ONCE], add_special_tokens=False)
            lists = [x.ids for x in found]
            counts.append(np.fromiter(map(len, lists), np.int32, len(lists)))
            ids.append(np.fromiter(chain.from_iterable(lists), np.uint32, int(counts[-1].sum())))
        count = np.concatenate(counts)
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.index = np.insert(self.index, at, len(self.first) + np.arange(len(count), dtype=np.int32))
        first = len(self.pool) + np.cumsum(count, dtype=np.int64) - count
        self.first = np.concatenate([self.first, first.astype(np.int32)])
        self.count = np.concatenate([self.count, count])
        self.pool = np.concatenate([self.pool, *ids])

    def part_starts(self, column: pa.Array, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where to cut a batch of texts; not within those that may name a special token."""
        starts = part_starts(data, offsets)
        if self.marker is None:
            return starts
        named = pc.fill_null(pc.match_substring(column, self.marker), False).to_numpy(zero_copy_only=False)
        if not named.any():
            return starts
        text = np.searchsorted(offsets, starts, "right") - 1
        return starts[~named[text] | (starts == offsets[text])]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, one text after another, and the texts' offsets."""
        data, offsets = arrow.utf8(column)
        starts = self.part_starts(column, data, offsets)
        ends = np.append(starts[1:], len(data))
        distinct, at, which = np.unique(
            arrow.span_hashes(data, starts, ends, lower=False), return_index=True, return_inverse=True
        )
        if len(self.known) > MOST_PARTS or len(self.pool) > MOST_IDS:
            self.forget()
        place = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = place < len(self.known)
        new[inside] = self.known[place[inside]] != distinct[inside]
        if new.any():
            raw = data.tobytes()
            spans = zip(starts[at[new]].tolist(), ends[at[new]].tolist(), strict=True)
            self.learn(distinct[new], [raw[a:b].decode("utf-8") for a, b in spans])
        index = self.index[np.searchsorted(self.known, distinct)]
        # The end id follows the last part of each text.
        index = np.insert(index[which], np.searchsorted(starts, offsets[1:]), 0)
        counts = self.count[index].astype(np.int64)
        ids = self.pool[np.repeat(self.first[index], counts) + arrow.counted_from(counts)]
        last = np.flatnonzero(index == 0)
        return ids, np.concatenate([[0], np.cumsum(counts)[last]])


@lru_cache(maxsize=2)
def encoder(path: str, end_id: int = 0) -> Encoder:
    """The worker's own encoder for a tokenizer file."""
    return Encoder(path, end_id)
