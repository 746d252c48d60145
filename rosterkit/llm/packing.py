"""Best-fit packing of token sequences into training sequences of fixed length.

Rounds go from the longest pieces to the shortest. In each round the pieces of
one length meet the open gaps, sorted by size: they take the smallest gaps
that hold them, one piece per gap in order of rank, the gaps shrink, and what
is left repeats or opens new sequences. Pieces of one length and sequences of
one gap are alike, so a round handles them as counted runs. A plan therefore
costs the same for a thousand documents or a trillion; Spark counts the
lengths before it and deals the placements out after it.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.llm.arrow import slices
from rosterkit.llm.tables import documents, numbered, stored
from rosterkit.llm.tokens import encoder, tokenizer_file

CAPACITY = 2048
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
# Text bytes encoded at once, so that a worker stays small.
ENCODED_BYTES = 1 << 20
RUN = ["length", "first_rank", "last_rank", "first_sequence", "offset"]


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length; lengths are 1 to ``capacity``.

    Returns runs ``(length, first rank, last rank, first sequence, offset)``:
    the piece of that length and rank r lies in sequence ``first sequence +
    r - first rank`` at ``offset``.
    """
    runs: list[tuple[int, int, int, int, int]] = []
    # Open sequences as (gap, first sequence, how many), by gap.
    gaps: list[tuple[int, int, int]] = []
    opened = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, (length, -1, 0))
            if at == len(gaps):
                fresh = -(-left // (capacity // length))
                gap, first, many = capacity, opened, fresh
                opened += fresh
            else:
                gap, first, many = gaps.pop(at)
            taken = min(left, many)
            runs.append((length, rank, rank + taken - 1, first, capacity - gap))
            if gap > length:
                insort(gaps, (gap - length, first, taken))
            if many > taken:
                insort(gaps, (gap, first + taken, many - taken))
            rank, left = rank + taken, left - taken
    return runs


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0, with_ids: bool = False
) -> DataFrame:
    """The pieces of each document: its ids and the end id, cut only where
    longer than ``capacity``. Null and empty texts are one piece of one id.

    With ``with_ids`` each piece carries its ids as ``ids``.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=ENCODED_BYTES):
            ids, offsets = encoder(tokenizer, end_id).encode(batch.column(1))
            doc, piece, begin, end = _cut(offsets, capacity)
            raw = memoryview(ids.astype("<u4").tobytes())
            spans = zip(begin.tolist(), end.tolist(), strict=True)
            columns = {
                "doc_id": batch.column(0).take(pa.array(doc)),
                "piece": pa.array(piece.astype(np.int32)),
                "start": pa.array(begin - offsets[doc]),
                "length": pa.array(end - begin),
                "ids_crc32": pa.array([zlib.crc32(raw[4 * a : 4 * b]) for a, b in spans], pa.int64()),
            }
            if with_ids:
                cuts = pa.array(np.append(begin, len(ids)).astype(np.int32))
                columns["ids"] = pa.ListArray.from_arrays(cuts, pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select("doc_id", "text").mapInArrow(cut, f"{PIECES}, ids array<int>" if with_ids else PIECES)


def _cut(offsets: np.ndarray, capacity: int) -> tuple[np.ndarray, ...]:
    """Document, number, begin and end of every piece of a batch of documents."""
    lengths = np.diff(offsets)
    many = -(-lengths // capacity)
    doc = np.repeat(np.arange(len(lengths)), many)
    piece = np.arange(len(doc)) - np.repeat(np.cumsum(many) - many, many)
    begin = offsets[doc] + piece * capacity
    return doc, piece, begin, np.minimum(begin + capacity, offsets[doc + 1])


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of the given ``length``.

    Every row is placed by itself, whatever its ``doc_id``, so repeated ids and
    rows without one lose nothing. Only the counts of the lengths, at most
    ``capacity`` rows, reach the driver. An empty table stays empty.
    """
    spark = pieces.sparkSession
    # Stored rows keep their numbers, so each has a key of its own.
    pieces = stored(pieces).withColumn("row", F.monotonically_increasing_id())
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = pd.DataFrame(best_fit(counts, capacity), columns=RUN).astype("int64")
    plan = spark.createDataFrame(runs, ", ".join(f"{c} long" for c in RUN))
    ranked = numbered(pieces, ["length"], ["row"], sum(counts.values()), "rank")
    return (
        ranked.join(F.broadcast(plan), "length")
        .filter(F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
        .withColumn("sequence_id", F.col("first_sequence") + F.col("rank") - F.col("first_rank"))
        .drop("row", "rank", "first_rank", "last_rank", "first_sequence")
    )


def packed_sequences(
    docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0
) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, the ids of the
    documents in it and its token ids, in order.

    Rows of ``docs`` without an id, or with an id that others have too, are
    packed like all others.
    """
    parts = pack(token_pieces(docs, tokenizer, capacity, end_id, with_ids=True), capacity)
    # A sequence holds at most ``capacity`` ids, so its list is bounded.
    whole = parts.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias("parts")
    )
    return whole.select(
        "sequence_id",
        F.col("parts.doc_id").alias("doc_ids"),
        F.flatten("parts.ids").alias("input_ids"),
    )


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens."""
    path = tokenizer_file("word_bpe_49k.json", tokenizers)
    pieces = token_pieces(documents(spark, folder), path, CAPACITY)
    return pack(pieces).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
