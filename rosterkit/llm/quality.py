"""Text quality by a small convolutional network over bytes, trained with numpy.

Filters slide over the whole text. Each keeps its strongest response in every
chunk; chunks overlap by half. A text's features are the chunks' mean, and one
logistic unit turns them into the probability that the text is good. Chunks of
repeated words answer few filters, so they stand out as much as odd characters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.llm.arrow import counted_from, slices, utf8
from rosterkit.llm.tables import documents
from rosterkit.sources.tables import read_table

# A chunk is two neighbouring halves; one without a neighbour stands alone.
HALF = 128
WIDTHS, FILTERS = (2, 4), 16
FEATURES = len(WIDTHS) * FILTERS
GOOD = 0.7

# Training uses one piece of each of at most this many labelled texts.
TEXTS = 4000
PIECE, SHORT_PIECE = 1500, 200
STEPS, BATCH, RATE = 500, 32, 0.01
# Halves handled at once, so that their responses stay in the processor's cache.
BLOCK = 64


@dataclass(frozen=True)
class Halves:
    """Texts cut into halves of a chunk: where each half begins in ``data``, how
    many bytes its text has from there on, and how many halves each text has."""

    data: np.ndarray
    begin: np.ndarray
    left: np.ndarray
    many: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> Halves:
        lengths = np.diff(offsets)
        many = -(-lengths // HALF)
        within = counted_from(many) * HALF
        begin, left = np.repeat(offsets[:-1], many) + within, np.repeat(lengths, many) - within
        return cls(np.append(data, np.uint8(0)), begin, left, many)

    def bytes_at(self, half: np.ndarray | slice, place: np.ndarray) -> np.ndarray:
        """The bytes at places of halves; zero past the end of the text."""
        return self.data[np.where(place < self.left[half], self.begin[half] + place, -1)]


@dataclass
class QualityNetwork:
    """``filterN`` holds a weight per place, byte and filter of width N."""

    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, seed: int = 3) -> QualityNetwork:
        draw = np.random.default_rng(seed)
        weights = {f"filter{w}": draw.normal(0, 0.3, (w, 256, FILTERS)) for w in WIDTHS}
        # The last weight of the output is for how full the chunks are.
        weights |= {"threshold": np.zeros(FEATURES), "bias": np.zeros(1)}
        weights["out"] = np.append(draw.normal(0, 0.2, FEATURES), 0)
        return cls({k: v.astype(np.float32) for k, v in weights.items()})

    def pairs(self) -> list[list[np.ndarray]]:
        """For each width, what every pair of bytes adds at each second place."""
        tables = []
        for width in WIDTHS:
            one = self.weights[f"filter{width}"]
            tables.append(
                [(one[k][:, None] + one[k + 1][None]).reshape(1 << 16, FILTERS) for k in range(0, width, 2)]
            )
        return tables

    def strongest(
        self, halves: Halves, tables: list[list[np.ndarray]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response in each half, and its place."""
        best = np.empty((len(halves.begin), FEATURES), np.float32)
        place = np.empty((len(halves.begin), FEATURES), np.uint8)
        reach = np.arange(HALF + max(WIDTHS) - 1)
        for k in range(0, len(best), BLOCK):
            rows = np.arange(k, min(k + BLOCK, len(best)))[:, None]
            cut = halves.bytes_at(rows, reach)
            some = cut[:, :-1].astype(np.int64) * 256 + cut[:, 1:]
            beyond = reach[:HALF] >= halves.left[rows]
            for w, parts in enumerate(tables):
                found = np.take(parts[0], some[:, :HALF], axis=0)
                for n, part in enumerate(parts[1:], 1):
                    found += np.take(part, some[:, 2 * n : 2 * n + HALF], axis=0)
                if beyond.any():
                    found[beyond] = -np.inf
                columns = slice(w * FILTERS, (w + 1) * FILTERS)
                at = found.argmax(axis=1)
                place[k : k + BLOCK, columns] = at
                best[k : k + BLOCK, columns] = np.take_along_axis(found, at[:, None], 1)[:, 0]
        return best, place

    def features(self, halves: Halves, best: np.ndarray) -> tuple[np.ndarray, ...]:
        """Features per text; then per chunk its text, the halves that answered
        most and which responses count; and the number of chunks per text."""
        many, size = halves.many, np.minimum(halves.left, HALF)
        chunks = np.maximum(many - 1, np.minimum(many, 1))
        text = np.repeat(np.arange(len(many)), chunks)
        first = (np.cumsum(many) - many)[text] + counted_from(chunks)
        second = np.minimum(first + 1, (np.cumsum(many) - 1)[text])
        later = best[second] > best[first]
        pooled = np.where(later, best[second], best[first]) + self.weights["threshold"]
        full = (size[first] + np.where(second > first, size[second], 0)) / (2 * HALF)
        rows = np.column_stack([np.maximum(pooled, 0), full])
        sums = np.zeros((len(many), rows.shape[1]))
        filled = np.flatnonzero(chunks)
        if len(filled):
            sums[filled] = np.add.reduceat(rows, (np.cumsum(chunks) - chunks)[filled], axis=0, dtype=np.float64)
        means = sums / np.maximum(chunks, 1)[:, None]
        return means, text, np.where(later, second[:, None], first[:, None]), pooled > 0, chunks

    def _chance(self, means: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(means @ self.weights["out"].astype(np.float64) + self.weights["bias"])))

    def chances(self, data: np.ndarray, offsets: np.ndarray, tables: list[list[np.ndarray]]) -> np.ndarray:
        """The probability that each whole text is good; an empty text has no features."""
        halves = Halves.of(data, offsets)
        return self._chance(self.features(halves, self.strongest(halves, tables)[0])[0])

    def gradients(self, data: np.ndarray, offsets: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean cross-entropy for each weight."""
        halves = Halves.of(data, offsets)
        best, place = self.strongest(halves, self.pairs())
        means, text, source, counts, chunks = self.features(halves, best)
        error = (self._chance(means) - labels) / len(labels)
        back = (error / np.maximum(chunks, 1))[text][:, None] * self.weights["out"][:-1] * counts
        grads = {"out": means.T @ error, "bias": error.sum(keepdims=True), "threshold": back.sum(axis=0)}
        channel = np.arange(FILTERS)
        for w, width in enumerate(WIDTHS):
            columns = slice(w * FILTERS, (w + 1) * FILTERS)
            half = source[:, columns]
            at = place[half, channel + w * FILTERS].astype(np.int64)
            grads[f"filter{width}"] = np.zeros((width, 256, FILTERS))
            for k in range(width):
                np.add.at(grads[f"filter{width}"][k], (halves.bytes_at(half, at + k), channel), back[:, columns])
        return grads


def train(texts: list[str], labels: list[int]) -> QualityNetwork:
    """Fit a network to texts labelled 1 (good) or 0 with Adam, the same way each time."""
    network, draw = QualityNetwork.fresh(), np.random.default_rng(5)
    first = {k: np.zeros_like(v) for k, v in network.weights.items()}
    second = {k: np.zeros_like(v) for k, v in network.weights.items()}
    order: np.ndarray = np.zeros(0, np.int64)
    column, truth = pa.array(texts, pa.string()), np.array(labels)
    for step in range(1, STEPS + 1):
        if len(order) < BATCH:
            order = np.append(order, draw.permutation(len(labels)))
        some, order = order[:BATCH], order[BATCH:]
        grads = network.gradients(*utf8(column.take(pa.array(some))), truth[some])
        for name, grad in grads.items():
            first[name] += 0.1 * (grad - first[name])
            second[name] += 0.001 * (grad * grad - second[name])
            scale = np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8
            network.weights[name] -= RATE * first[name] / (1 - 0.9**step) / scale
    return network


def train_on(docs: DataFrame, labels: DataFrame, most: int = TEXTS) -> QualityNetwork | None:
    """Train on a piece of each of up to ``most`` labelled texts, chosen by a hash.

    ``labels`` has ``doc_id`` and ``quality`` (1 is good); rows without either,
    and texts that are null, are left out. Only ids are ranked to choose the
    texts. Every fourth piece is short, so that short texts are known too.
    Without any labelled text there is no network.
    """
    known = labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
    chosen = known.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most)
    drawn = F.xxhash64("doc_id", F.lit("piece"))
    size = F.when(F.pmod(drawn, F.lit(4)) > 0, PIECE).otherwise(20 + F.pmod(drawn, F.lit(SHORT_PIECE)))
    start = F.pmod(drawn, F.greatest(F.length("text") - size, F.lit(0)) + 1) + 1
    sample = (
        docs.select("doc_id", "text")
        .filter(F.col("text").isNotNull())
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "quality", F.substring("text", start.cast("int"), size.cast("int")).alias("text"))
        .orderBy("doc_id", "quality", "text")
        .collect()
    )
    return train([r["text"] for r in sample], [r["quality"] for r in sample]) if sample else None


def score_quality(docs: DataFrame, network: QualityNetwork | None) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` of each row, from its whole text alone.

    ``score`` is the probability that the text is good, and ``predicted`` is 1
    from 0.7 on. A null text counts as empty. Without a network every score is
    0.5. Rows are scored one by one, so repeated rows and rows without an id
    stay, and other columns play no part.
    """

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = network.pairs() if network else []
        for batch in slices(batches, most=1 << 18):
            score = np.full(batch.num_rows, 0.5)
            if network:
                score = network.chances(*utf8(batch.column(1)), tables)
            predicted = pa.array((score >= GOOD).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score), predicted], ["doc_id", "score", "predicted"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, score double, predicted int")


def held_out(doc_id: Column) -> Column:
    """True for the quarter of all ids whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from three quarters of the labels."""
    docs, labels = documents(spark, folder), read_table(spark, folder, "labels")
    network = train_on(docs, labels.filter(~held_out(F.col("doc_id"))))
    return score_quality(docs, network).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"
    )
