"""Removing long byte strings that already stood earlier in the corpus.

Each window of 100 bytes that equals an earlier one is removed, the first one
stays. Windows are brought together by their anchors (see :mod:`anchors`):

1. Stretches of text are dealt by their anchor's gram. Of equal stretches all
   but the first are repeats as a whole.
2. Where different stretches share a gram, their bytes are compared: a suffix
   array of what they have in common puts equal windows side by side.
   If very many share it, as around a passage that is everywhere, each of their
   windows is dealt by its own hash instead, so that many tasks take part.
3. The repeats go back to their documents and their bytes are removed.

The text itself is dealt once, by document.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.llm.anchors import LENGTH, Stretches, stretches, windows
from rosterkit.llm.arrow import slices, utf8
from rosterkit.llm.suffix_array import suffix_array
from rosterkit.llm.tables import documents, stored

# A run of windows: the document, its first window and how many. ``gram`` is
# set while the run must still be compared, by its bytes or, if many different
# stretches share the gram (``crowded``), window by window.
RUN = "doc_id long, start int, count int, place int, gram long"
RUNS = f"{RUN}, crowded boolean"
FOUND = f"{RUN}, whole long, done boolean"
REPEATS = "array<struct<start:int,count:int>>"
BYTES = f"{FOUND}, bytes binary"
# Most different stretches of one gram that one task compares by their bytes, which
# takes it about two seconds. Dealing them by window sends some 35 rows for each.
CROWD = 10_000


def _table(names: str, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names.split())


def _firsts(doc, start, gram, whole) -> tuple[np.ndarray, np.ndarray]:
    """Order by gram, stretch, document and start; and which are the first of their stretch.

    A place that is given several times, as by repeated rows, comes once.
    """
    order = np.lexsort((start, doc, whole, gram))
    first, place = np.ones(len(order), bool), np.ones(len(order), bool)
    first[1:] = (np.diff(gram[order]) != 0) | (np.diff(whole[order]) != 0)
    place[1:] = first[1:] | (np.diff(doc[order]) != 0) | (np.diff(start[order]) != 0)
    return order[place], first[place]


def _reduced(doc: np.ndarray, s: Stretches) -> pa.RecordBatch:
    """The stretches of a slice, as ``FOUND``. Repeats within it are settled at once,
    so a passage that is everywhere sends one row per slice to its gram's task."""
    order, first = _firsts(doc, s.start, s.gram, s.whole)
    back = np.argsort(order)
    order, done = order[back], ~first[back]
    text, start, count, place, gram, whole, doc = (
        c[order] for c in (s.text, s.start, s.count, s.place, s.gram, s.whole, doc)
    )
    # Neighbouring repeats become one run; each goes to a task by its own place.
    lead = np.ones(len(done), bool)
    lead[1:] = ~(done[1:] & done[:-1] & (text[1:] == text[:-1]) & (start[1:] == start[:-1] + count[:-1]))
    count = np.add.reduceat(count, np.flatnonzero(lead))
    gram = np.where(done, doc * 1_000_003 + start, gram)
    kept = [c[lead].astype(t) for c, t in ((doc, "i8"), (start, "i4"))]
    return _table(
        "doc_id start count place gram whole done", *kept, count.astype(np.int32),
        place[lead].astype(np.int32), gram[lead], whole[lead], done[lead],
    )


def _find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of the texts."""
    for batch in slices(batches):
        doc_ids = batch.column(0).to_numpy(zero_copy_only=False)
        s = stretches(*utf8(batch.column(1)))
        if len(s.text):
            yield _reduced(doc_ids[s.text], s)


def _settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of a task's stretches, keep repeats, and firsts that share a gram with others."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    doc, start, count, place, gram, whole = (table.column(k).to_numpy() for k in range(6))
    done = table.column(6).to_numpy(zero_copy_only=False)
    names = "doc_id start count place gram crowded"
    yield _table(
        names, doc[done], start[done], count[done], place[done],
        pa.nulls(int(done.sum()), pa.int64()), np.zeros(int(done.sum()), bool),
    )
    doc, start, count, place, gram, whole = (c[~done] for c in (doc, start, count, place, gram, whole))
    order, first = _firsts(doc, start, gram, whole)
    if not len(order):
        return
    group = np.cumsum(np.concatenate([[0], np.diff(gram[order]) != 0]))
    different = np.bincount(group, first)[group]
    chosen = ~first | (different > 1)
    kept = order[chosen]
    yield _table(
        names, doc[kept], start[kept], count[kept], place[kept],
        pa.array(gram[kept], mask=~first[chosen]), (first & (different > CROWD))[chosen],
    )


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What must still be compared: the bytes under each open run of a document,
    or the windows of a crowded one, each as a stretch of its own."""
    for batch in slices(batches):
        data, offsets = utf8(batch.column(1))
        doc_ids = batch.column(0).to_numpy(zero_copy_only=False)
        raw, rows, crowded = data.tobytes(), [], []
        for d, (doc_id, runs) in enumerate(zip(doc_ids.tolist(), batch.column(2).to_pylist(), strict=True)):
            for r in runs or ():
                if r["crowded"]:
                    crowded.append((d, r["start"], r["count"], r["place"], r["gram"]))
                elif r["gram"] is not None:
                    begin = int(offsets[d]) + r["start"]
                    text = raw[begin : begin + r["count"] + LENGTH - 1]
                    rows.append((doc_id, r["start"], r["count"], r["place"], r["gram"], text))
        if rows:
            doc, start, count, place, gram, text = zip(*rows, strict=True)
            small = [np.array(c, np.int32) for c in (start, count, place)]
            yield _table(
                "doc_id start count place gram whole done bytes", doc, *small, gram,
                pa.nulls(len(rows), pa.int64()), np.zeros(len(rows), bool), text,
            )
        for s in windows(data, offsets, np.array(sorted(crowded), np.int64)) if crowded else ():
            found = _reduced(doc_ids[s.text], s)
            yield found.append_column("bytes", pa.nulls(found.num_rows, pa.binary()))


def _common(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _shared(texts: list[bytes]) -> list[int]:
    """For each text, the longest prefix that another one has too."""
    order = sorted(range(len(texts)), key=texts.__getitem__)
    longest = [0] * len(texts)
    for a, b in zip(order, order[1:]):
        common = _common(texts[a], texts[b])
        longest[a], longest[b] = max(longest[a], common), max(longest[b], common)
    return longest


def repeated_windows(found: list[tuple[int, int, int, bytes]]) -> list[tuple[int, int, int]]:
    """Windows that repeat an earlier one, among stretches with one gram.

    ``found`` has document, start, place of the gram and bytes of different
    stretches; the result has runs of document, first window and count.
    """
    right = _shared([text[place:] for _, _, place, text in found])
    left = _shared([text[:place][::-1] for _, _, place, text in found])
    firsts: dict[bytes, tuple[int, int]] = {}
    repeats = []
    # Equal windows lie where another stretch agrees with this one around the gram.
    for (doc, start, place, text), r, l in sorted(zip(found, right, left, strict=True)):
        common = text[place - l : place + r]
        if len(common) < LENGTH:
            continue
        if common in firsts:
            repeats.append((doc, start + place - l, len(common) - LENGTH + 1))
        else:
            firsts[common] = doc, start + place - l
    if len(firsts) < 2:
        return repeats
    # 0 stands between the texts, so no window reaches over an end.
    joined, where = [], []
    for text, (doc, start) in firsts.items():
        windows = len(text) - LENGTH + 1
        where += [(doc, start + k) if k < windows else None for k in range(len(text) + 1)]
        joined += [b + 1 for b in text] + [0]
    symbols = np.array(joined, np.uint16)
    windows = np.lib.stride_tricks.sliding_window_view(symbols, LENGTH)
    order = np.array([i for i in suffix_array(joined) if where[i]])
    equal = np.concatenate(
        [(windows[order[k : k + 4096]][:-1] == windows[order[k : k + 4096]][1:]).all(axis=1)
         for k in range(0, len(order) - 1, 4095)] or [np.zeros(0, bool)]
    )
    run = []
    for i, same in zip(order.tolist(), [*equal.tolist(), False], strict=True):
        run.append(where[i])
        if not same:
            repeats += [(doc, start, 1) for doc, start in sorted(run)[1:]]
            run = []
    return repeats


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the stretches of each gram that a task holds; settle single windows."""
    groups, single = defaultdict(set), []
    for batch in batches:
        alone = pc.is_null(batch.column("bytes"))
        single.append(batch.filter(alone))
        whole = batch.filter(pc.invert(alone)).select(["gram", "doc_id", "start", "place", "bytes"])
        for gram, *stretch in zip(*(c.to_pylist() for c in whole.columns), strict=True):
            groups[gram].add(tuple(stretch))
    for found in _settle(single):
        # Windows of equal hashes but different grams are not repeats.
        yield found.filter(pc.is_null(found.column("gram"))).select(["doc_id", "start", "count"])
    for found in groups.values():
        if repeats := repeated_windows(list(found)):
            doc, start, count = zip(*repeats, strict=True)
            yield _table("doc_id start count", doc, np.array(start, np.int32), np.array(count, np.int32))


def with_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``repeats``: runs of windows that stood earlier.

    Every row of ``docs`` has a ``doc_id``.
    """
    texts = docs.select("doc_id", "text")
    rows = texts.mapInArrow(_find, FOUND).repartition("gram").mapInArrow(_settle, RUNS)
    known = stored(
        rows.groupBy("doc_id").agg(F.collect_list(F.struct("start", "count", "place", "gram", "crowded")).alias("runs"))
    )
    # Read twice below in one form, so that Spark deals the texts out once.
    matched = texts.join(known, "doc_id", "left").select("doc_id", "text", "runs")
    more = (
        matched.mapInArrow(_cut, BYTES)
        .repartition("gram")
        .mapInArrow(_compare, "doc_id long, start int, count int")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "count")).alias("more"))
    )
    closed = F.transform(
        F.filter("runs", lambda r: r["gram"].isNull()),
        lambda r: F.struct(r["start"].alias("start"), r["count"].alias("count")),
    )
    none = F.array().cast(REPEATS)
    repeats = F.concat(F.coalesce(closed, none), F.coalesce("more", none))
    return matched.join(more, "doc_id", "left").select("doc_id", "text", repeats.alias("repeats"))


def _kept(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """For each slice: its document ids, text offsets, bytes, and which bytes are repeats."""
    for batch in slices(batches):
        data, offsets = utf8(batch.column(1))
        repeats = batch.column(2)
        runs = repeats.flatten()
        doc = np.repeat(np.arange(len(repeats)), pc.list_value_length(repeats).to_numpy(zero_copy_only=False))
        start, count = (runs.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
        edge = np.zeros(len(data) + 1, np.int64)
        np.add.at(edge, offsets[doc] + start, 1)
        np.subtract.at(edge, offsets[doc] + start + count + LENGTH - 1, 1)
        yield batch.column(0), offsets, data, np.cumsum(edge)[:-1] > 0


def repeat_digests(docs: DataFrame) -> DataFrame:
    """What removing repeated strings leaves of each document.

    Earlier means a smaller ``doc_id``, or the same document and an earlier
    start; strings are judged on the input. Repeated rows of one ``doc_id`` and
    text are one document: they repeat nothing of each other. Rows without a
    ``doc_id`` have no place in the order: they stay whole, and nothing counts
    as a repeat of them. Returns ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed runs) and ``kept_sha256`` of the bytes
    that stay. Null texts are empty; texts shorter than a window stay whole.
    """

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, offsets, data, gone in _kept(batches):
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            inner = offsets[:-1][offsets[:-1] < len(data)]
            begins[inner] = gone[inner]
            sums = [np.concatenate([[0], np.cumsum(x)]) for x in (gone, begins)]
            spans = zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)
            yield _table(
                "doc_id n_bytes n_removed n_spans kept_sha256", doc_ids, np.diff(offsets),
                *(np.diff(s[offsets]) for s in sums),
                [hashlib.sha256(data[a:b][~gone[a:b]].tobytes()).hexdigest() for a, b in spans],
            )

    # Kept apart, so that rows without an id do not meet in one task.
    loose = docs.filter("doc_id IS NULL").select("doc_id", "text", F.array().cast(REPEATS).alias("repeats"))
    return with_repeats(docs.filter("doc_id IS NOT NULL")).unionByName(loose).mapInArrow(
        digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated strings removed from ``text``; ``n_chars`` follows.

    A character that is cut in half goes too. Documents of which nothing is
    left are dropped; those that had no text before stay. Rows without a
    ``doc_id`` stay as they are.
    """
    loose, docs = docs.filter("doc_id IS NULL"), docs.filter("doc_id IS NOT NULL")

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, offsets, data, gone in _kept(batches):
            changed = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(gone)])[offsets]))
            cut = [
                data[offsets[d] : offsets[d + 1]][~gone[offsets[d] : offsets[d + 1]]].tobytes()
                for d in changed.tolist()
            ]
            texts = pa.array([c.decode("utf-8", "ignore") for c in cut], pa.string())
            yield pa.RecordBatch.from_arrays([doc_ids.take(pa.array(changed)), texts], ["doc_id", "_cut"])

    # Repeated rows have one result.
    cut = with_repeats(docs).mapInArrow(clean, "doc_id long, _cut string").dropDuplicates(["doc_id"])
    # Taken from its table, since ``docs`` may have a column of any name.
    left = cut["_cut"]
    new = {"text": F.coalesce(left, docs["text"])}
    if "n_chars" in docs.columns:
        size = F.length(left).cast(docs.schema["n_chars"].dataType)
        new["n_chars"] = F.when(left.isNotNull(), size).otherwise(docs["n_chars"])
    kept = docs.join(cut, docs["doc_id"] == cut["doc_id"], "left").filter(left.isNull() | (left != ""))
    return kept.select(*[new.get(c, docs[c]).alias(c) for c in docs.columns]).unionByName(loose)


def repeated_document_text(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all documents after removing repeated strings of 100 bytes."""
    return repeat_digests(documents(spark, folder))
