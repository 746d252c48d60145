"""Drawing documents that resemble a target collection, by importance resampling.

Runs of one to three words fall into buckets by their checksums. A bucket's
gain says how much more often the target uses it than the corpus does, and a
document's weight is the sum of its runs' gains. Random noise added to the
weights turns the highest scores into a draw without replacement.

Most words, and pairs of words, are a few frequent ones. Their checksums are
broadcast as a small table. Only other words and pairs are read byte by byte
or put together from their parts, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterkit.llm.arrow import mixed, runs, slices, span_hashes, utf8
from rosterkit.llm.contamination import WORD_BYTES
from rosterkit.llm.crc import checksums, joined
from rosterkit.llm.tables import documents, stored
from rosterkit.sources.tables import read_table

BUCKETS = 10_000
# A word or pair is frequent if it makes up this share of the text of some task.
FREQUENT = 1 / 5000
# Most frequent words and pairs that are broadcast, 12 bytes each.
HEAD = 20_000
# Documents with fewer words are never drawn.
LEAST_WORDS = 20
PERCENT, SEED = 5, 42

_PAIR = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Words:
    """The words of a batch of texts: hashes, byte spans and each text's first word."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Words:
        data, offsets = utf8(column)
        starts, ends, first = runs(WORD_BYTES[data], offsets)
        hashes = span_hashes(data, starts, ends)
        capital = (data >= 65) & (data <= 90)
        return cls(data + capital * np.uint8(32), hashes, starts, ends, first)

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Where two words of one text follow each other, and the pairs' hashes."""
        text = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        at = np.flatnonzero(text[1:] == text[:-1])
        return at, mixed(self.hashes[at] * _PAIR + self.hashes[at + 1])


@dataclass
class FrequentRuns:
    """Checksums of frequent words and pairs by their hashes, which ascend."""

    hashes: np.ndarray
    checksums: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The known checksums (0 for others), and the places of the others."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.uint32), np.arange(len(hashes))
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = self.hashes[place] == hashes
        return np.where(known, self.checksums[place], np.uint32(0)), np.flatnonzero(~known)


NONE_FREQUENT = FrequentRuns(np.zeros(0, np.uint64), np.zeros(0, np.uint32))


def run_checksums(words: Words, frequent: FrequentRuns) -> list[tuple[np.ndarray, np.ndarray]]:
    """For runs of one, two and three words: their first words and checksums."""
    single, rare = frequent.find(words.hashes)
    single[rare] = checksums(words.data, words.starts[rare], words.ends[rare])
    # Every further word of a run comes with the space before it.
    length = words.ends - words.starts
    space = checksums(np.array([32], np.uint8), np.zeros(1, np.int64), np.ones(1, np.int64))
    spaced = joined(np.broadcast_to(space, single.shape), single, length)
    at, hashes = words.pairs()
    double, rare = frequent.find(hashes)
    double[rare] = joined(single[at[rare]], spaced[at[rare] + 1], length[at[rare] + 1] + 1)
    # A pair is continued by the pair that begins with its second word.
    on = np.flatnonzero(at[1:] == at[:-1] + 1)
    third = at[on] + 2
    triple = joined(double[on], spaced[third], length[third] + 1)
    return [(np.arange(len(single)), single), (at, double), (at[on], triple)]


def frequent_runs(docs: DataFrame, most: int = HEAD) -> FrequentRuns:
    """The checksums of the most frequent words and pairs of all texts.

    Tasks pass on only what is frequent in some slice of their text, which
    anything frequent in the corpus is. What is missed costs time, no accuracy.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words.of(batch.column(0))
            (_, single), (_, double), _ = run_checksums(words, NONE_FREQUENT)
            for hashes, sums in ((words.hashes, single), (words.pairs()[1], double)):
                distinct, at, times = np.unique(hashes, return_index=True, return_counts=True)
                often = times > max(1, FREQUENT * len(hashes))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(distinct[often].view(np.int64)),
                        pa.array(sums[at[often]].astype(np.int64)),
                        pa.array(times[often]),
                    ],
                    ["hash", "checksum", "times"],
                )

    found = docs.select("text").mapInArrow(count, "hash long, checksum long, times long")
    head = found.groupBy("hash").agg(F.min("checksum").alias("checksum"), F.sum("times").alias("times"))
    rows = head.orderBy(F.desc("times"), "hash").limit(most).select("hash", "checksum").toArrow()
    hashes = rows["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return FrequentRuns(hashes[order], rows["checksum"].to_numpy().astype(np.uint32)[order])


def bucket_totals(docs: DataFrame, frequent: Broadcast) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in slices(batches):
            for _, sums in run_checksums(Words.of(batch.column(0)), frequent.value):
                totals += np.bincount(sums % BUCKETS, minlength=BUCKETS)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "runs"])

    counted = docs.select("text").mapInArrow(count, "bucket long, runs long")
    totals = np.zeros(BUCKETS, np.int64)
    for bucket, many in counted.groupBy("bucket").agg(F.sum("runs")).collect():
        totals[bucket] = many
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the
    target, with one run added to every bucket of either side."""
    more = (target + 1.0) * (corpus.sum() + float(BUCKETS))
    return np.floor(1000 * np.log(more / ((corpus + 1.0) * (target.sum() + float(BUCKETS))))).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, frequent: Broadcast) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every row of ``docs``."""

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words.of(batch.column(1))
            gained = np.zeros(len(words.hashes) + 1, np.int64)
            count = np.zeros(len(words.hashes) + 1, np.int64)
            for at, sums in run_checksums(words, frequent.value):
                gained[at + 1] += gains[sums % BUCKETS]
                count[at + 1] += 1
            sums = [np.diff(np.cumsum(x)[words.first]) for x in (gained, count)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(words.first)), pa.array(sums[1]), pa.array(sums[0])],
                ["doc_id", "n_words", "n_features", "weight"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        add_up, "doc_id long, n_words long, n_features long, weight long"
    )


def noisy_score(weight: str, doc_id: str, seed: int) -> Column:
    """The weight plus noise drawn from the id, in thousandths (Gumbel distributed)."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(doc_id).cast("string")), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(float(1 << 32))
    return F.col(weight) + F.floor(-1000 * F.log(-F.log(share)))


def ranked(rows: DataFrame, first: str, score: str, tie: str) -> DataFrame:
    """Add ``place``, from 1: rows with ``first`` go first, then by falling score.

    Rows are dealt to tasks by ranges of their scores and stored in order, so
    a row's place follows from the sizes of the parts before it.
    """
    order = [F.desc(first), F.desc(score), F.col(tie)]
    parts = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order))
    placed = parts.select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row")
    )
    # One row per task.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    sizes = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    within = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), 33)
    return placed.join(F.broadcast(sizes), "_part").select(
        *rows.columns, (F.col("_before") + within + 1).alias("place")
    )


def resample(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED
) -> DataFrame:
    """Draw ``percent`` of the documents with enough words, likelier ones like ``target``.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of
    every row of ``docs``; ``rank`` is null for those not drawn. Null texts have
    no words. Rows without an id have no score and are neither counted nor
    drawn, but their texts are part of the corpus. Repeated rows are drawn row
    by row. An empty target has no runs, so every text weighs by its rarity.
    """
    context = docs.sparkSession.sparkContext
    frequent = context.broadcast(frequent_runs(docs))
    gains = bucket_gains(bucket_totals(docs, frequent), bucket_totals(target, frequent))
    drawable = (F.col("n_words") >= LEAST_WORDS) & F.col("doc_id").isNotNull()
    scored = stored(
        weigh(docs, gains, frequent).select(
            "doc_id", "n_features", "weight", noisy_score("weight", "doc_id", seed).alias("score"),
            drawable.alias("drawable"),
        )
    )
    most = scored.filter("drawable").count() * percent // 100
    drawn = F.col("drawable") & (F.col("place") <= most)
    return ranked(scored, "drawable", "score", "doc_id").select(
        "doc_id", "n_features", "weight", "score", F.when(drawn, F.col("place")).alias("rank")
    )


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the ``benchmark`` texts, and a twentieth drawn by it."""
    return resample(documents(spark, folder), read_table(spark, folder, "benchmark"))
