"""Finding and removing benchmark items in a corpus.

The items' word sequences form one generalised suffix automaton. Documents
stream through it word by word; its state is the longest run of words just
read that also stands in an item. A window of ten item words, or a whole
shorter item, that is read completely marks its words as hit.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.llm.arrow import runs, slices, span_hashes, utf8
from rosterkit.llm.tables import documents
from rosterkit.sources.tables import read_table

WINDOW = 10
# Most item words in one automaton; more items take several, one after another.
AUTOMATON_WORDS = 200_000
# Automata that a worker keeps; one of that many words takes about 26 MB.
KEPT_AUTOMATA = 10

# Letters, digits and all characters beyond ASCII form words.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[48:58] = WORD_BYTES[65:91] = WORD_BYTES[97:123] = WORD_BYTES[128:] = True


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of a batch's words, their byte spans, and each text's first word."""
    data, offsets = utf8(column)
    starts, ends, first = runs(WORD_BYTES[data], offsets)
    return span_hashes(data, starts, ends), starts, ends, first


class SuffixAutomaton:
    """Generalised suffix automaton of items' words, with the items per window."""

    def __init__(self, items: list[tuple[str | None, np.ndarray]], window: int) -> None:
        self.window = window
        words = [w for _, w in items if len(w)]
        self.vocabulary = np.unique(np.concatenate(words or [np.zeros(0, np.uint64)]))
        self.shortest = min([window, *map(len, words)])
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(item, np.searchsorted(self.vocabulary, w).tolist()) for item, w in items if len(w)]
        for _, codes in coded:
            last = 0
            for code in codes:
                last = self._extend(last, code)
        self._pack()
        self.names = [item for item, _ in coded]
        self.holder = array("i", [-1]) * len(self.link)  # item with the window that ends in a state
        self.shared: dict[int, set] = {}  # items of the windows that several hold
        self.short: dict[int, list] = {}  # (words, item) of shorter items, by state
        pairs = set()
        for number, (item, codes) in enumerate(coded):
            pairs.update(a * len(self.vocabulary) + b for a, b in zip(codes, codes[1:]))
            state = matched = 0
            for code in codes:
                state, matched = self.step(state, matched, code)
                if matched == window:
                    if self.holder[state] < 0:
                        self.holder[state] = number
                    elif (other := self.names[self.holder[state]]) != item:
                        self.shared.setdefault(state, {other}).add(item)
            if len(codes) < window:
                self.short.setdefault(state, []).append((matched, item))
        self.pairs = np.array(sorted(pairs), np.int64)
        self.single = np.array(sorted({c[0] for _, c in coded if len(c) == 1}), np.int64)

    def _extend(self, last: int, code: int) -> int:
        """Append a word to the item that ends in ``last``; returns its new end."""
        known = self.next[last].get(code)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, code, known)
        new = self._state({}, self.length[last] + 1, 0)
        while last >= 0 and code not in self.next[last]:
            self.next[last][code] = new
            last = self.link[last]
        if last >= 0:
            after = self.next[last][code]
            exact = self.length[after] == self.length[last] + 1
            self.link[new] = after if exact else self._split(last, code, after)
        return new

    def _state(self, moves: dict[int, int], length: int, link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, last: int, code: int, state: int) -> int:
        """Give the shorter strings of ``state`` a state of their own."""
        copy = self._state(dict(self.next[state]), self.length[last] + 1, self.link[state])
        self.link[state] = copy
        while last >= 0 and self.next[last].get(code) == state:
            self.next[last][code] = copy
            last = self.link[last]
        return copy

    def _pack(self) -> None:
        """Move the finished states to flat arrays; most have one next word, the others keep a table."""
        self.link, self.length = array("i", self.link), array("i", self.length)
        single = [next(iter(moves.items())) if len(moves) == 1 else (-1, 0) for moves in self.next]
        self.word, self.after = (array("i", column) for column in zip(*single, strict=True))
        self.branches = {state: moves for state, moves in enumerate(self.next) if len(moves) > 1}
        del self.next

    def _move(self, state: int, code: int) -> int:
        """The state after reading a word, or 0 where no item goes on with it."""
        if self.word[state] == code:
            return self.after[state]
        moves = self.branches.get(state)
        return moves.get(code, 0) if moves else 0

    def step(self, state: int, matched: int, code: int) -> tuple[int, int]:
        """Read a word: the state and length, at most a window, of the longest match."""
        after = self._move(state, code)
        while state and not after:
            state = self.link[state]
            matched = self.length[state]
            after = self._move(state, code)
        if not after:
            return 0, 0
        state, matched = after, min(matched + 1, self.window)
        while self.length[self.link[state]] >= matched:
            state = self.link[state]
        return state, matched

    def candidates(self, codes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int]]:
        """Word ranges that may hold a match: neighbours there are neighbours in items."""
        known = codes >= 0
        joined = known[:-1] & known[1:]
        joined[first[1:-1][(first[1:-1] > 0) & (first[1:-1] < len(codes))] - 1] = False
        at = np.flatnonzero(joined)
        joined[at] = np.isin(codes[at] * len(self.vocabulary) + codes[at + 1], self.pairs)
        edge = np.diff(np.concatenate([[0], joined.view(np.int8), [0]]))
        begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) + 1
        long = end - begin >= self.shortest
        yield from zip(begin[long].tolist(), end[long].tolist(), strict=True)
        if len(self.single):
            alone = np.isin(codes, self.single)
            for a, b in zip(begin[long], end[long], strict=True):
                alone[a:b] = False
            yield from ((k, k + 1) for k in np.flatnonzero(alone).tolist())

    def scan(self, words: np.ndarray, first: np.ndarray, hit: np.ndarray, found: list[set]) -> None:
        """Mark the hit words and add the items found to each text's set."""
        if not len(words) or not len(self.vocabulary):
            return
        place = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        codes = np.where(self.vocabulary[place] == words, place, -1)
        for begin, end in self.candidates(codes, first):
            items = found[int(np.searchsorted(first, begin, "right")) - 1]
            state = matched = 0
            for k, code in enumerate(codes[begin:end].tolist(), begin + 1):
                state, matched = self.step(state, matched, code)
                if matched == self.window:
                    hit[k - matched : k] = True
                    items |= self.shared.get(state) or {self.names[self.holder[state]]}
                suffix = state if self.short else 0
                while suffix > 0:
                    for length, item in self.short.get(suffix, ()):
                        if length <= matched:
                            hit[k - length : k] = True
                            items.add(item)
                    suffix = self.link[suffix]


@dataclass
class Items:
    """Benchmark items as broadcast groups of hashed words, each of bounded size."""

    groups: list[tuple[str, Broadcast]]
    window: int

    def scan(self, column: pa.Array) -> tuple[np.ndarray, ...]:
        """Hit flags per word, the words' spans, each text's first word and items."""
        words, starts, ends, first = word_hashes(column)
        hit, found = np.zeros(len(words), bool), [set() for _ in range(len(column))]
        for name, group in self.groups:
            _automaton(name, group, self.window).scan(words, first, hit, found)
        return hit, starts, ends, first, found


_built: dict[str, SuffixAutomaton] = {}


def _automaton(name: str, group: Broadcast, window: int) -> SuffixAutomaton:
    """The worker's automaton of a group; it is built again only beyond ``KEPT_AUTOMATA``."""
    if name not in _built:
        while len(_built) >= KEPT_AUTOMATA:
            _built.pop(next(iter(_built)))
        _built[name] = SuffixAutomaton(group.value, window)
    return _built[name]


def broadcast_items(items: DataFrame, window: int = WINDOW) -> Items:
    """Hash the words of ``item_id``, ``text`` and broadcast them in bounded groups.

    Items without words match nothing. The driver holds one group at a time.
    """
    context, groups, group, held = items.sparkSession.sparkContext, [], [], 0
    for row in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = word_hashes(pa.array([row["text"]], pa.string()))[0]
        group.append((row["item_id"], words))
        held += len(words)
        if held >= AUTOMATON_WORDS:
            groups.append((uuid4().hex, context.broadcast(group)))
            group, held = [], 0
    return Items([*groups, (uuid4().hex, context.broadcast(group))], window)


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: words, hit words, and the items (by id, sorted) that occur.

    Null and empty texts have no words. An item without an id marks words but
    is not listed. Other columns of ``docs`` are ignored.
    """
    known = broadcast_items(items, window)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hit, _, _, first, found = known.scan(batch.column(1))
            hits = np.concatenate([[0], np.cumsum(hit)])
            names = [sorted(x for x in f if x is not None) for f in found]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(np.diff(first)), pa.array(np.diff(hits[first])),
                    pa.array(names, pa.list_(pa.string())),
                    pa.array([hashlib.sha256(",".join(n).encode()).hexdigest() for n in names]),
                ],
                ["doc_id", "n_words", "n_hit", "items", "items_sha256"],
            )

    kinds = "doc_id long, n_words long, n_hit long, items array<string>, items_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(find, kinds)


def decontaminated(
    docs: DataFrame, items: DataFrame, coverage: float = 0.5, window: int = WINDOW
) -> DataFrame:
    """``docs`` without the passages of ``items``; ``n_chars`` follows the text.

    Hit runs of words are cut out of the text. A document of which more than
    ``coverage`` of the words are hit is dropped. Others keep their text.
    """
    known = broadcast_items(items, window)
    at = {name: k for k, name in enumerate(docs.columns)}

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column(at["text"])
            hit, starts, ends, first, _ = known.scan(texts)
            if not hit.any():
                yield batch
                continue
            hits = np.diff(np.concatenate([[0], np.cumsum(hit)])[first])
            data, offsets = utf8(texts)
            raw, cut = data.tobytes(), texts.to_pylist()
            for d in np.flatnonzero(hits).tolist():
                edge = np.diff(np.concatenate([[0], hit[first[d] : first[d + 1]].view(np.int8), [0]]))
                begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1
                kept_from = [offsets[d], *ends[first[d] + end]]
                kept_to = [*starts[first[d] + begin], offsets[d + 1]]
                cut[d] = b"".join(raw[a:b] for a, b in zip(kept_from, kept_to, strict=True)).decode()
            columns = batch.columns
            columns[at["text"]] = pa.array(cut, texts.type)
            if "n_chars" in at:
                sizes = pc.utf8_length(columns[at["text"]]).cast(columns[at["n_chars"]].type)
                columns[at["n_chars"]] = pc.if_else(pa.array(hits > 0), sizes, columns[at["n_chars"]])
            kept = pa.array(hits <= coverage * np.diff(first))
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema).filter(kept)

    return docs.mapInArrow(clean, docs.schema)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the ``benchmark`` table, and how much."""
    found = contamination(documents(spark, folder), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        "items_sha256", (F.col("n_hit") > 0).alias("contaminated"),
    )
