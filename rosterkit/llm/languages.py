"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over the bytes of a window, each keeps its
strongest response, and a softmax over the responses gives the languages'
probabilities. The network is trained with numpy on pieces of labelled texts.
A document's probabilities are the mean over all its windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterkit.llm.arrow import counted_from, slices, utf8
from rosterkit.llm.tables import documents

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS, EMBEDDING = 16, 8
UNKNOWN = "und"

# Training uses at most this many texts per language, one piece of each.
TEXTS_PER_LANGUAGE = 600
PIECE_CHARS = 500
EPOCHS, BATCH, RATE = 8, 64, 0.01


@dataclass
class ByteNetwork:
    """Byte embedding, filters per width, and the softmax layer."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, languages: list[str], seed: int = 7) -> ByteNetwork:
        draw = np.random.default_rng(seed)
        shapes = {"embedding": (256, EMBEDDING), "out": (len(WIDTHS) * FILTERS, len(languages))}
        shapes |= {f"filter{w}": (w * EMBEDDING, FILTERS) for w in WIDTHS}
        weights = {k: draw.normal(0, s[0] ** -0.5 if k != "embedding" else 0.5, s) for k, s in shapes.items()}
        weights |= {f"bias{w}": np.zeros(FILTERS) for w in WIDTHS} | {"bias": np.zeros(len(languages))}
        return cls(languages, {k: v.astype(np.float32) for k, v in weights.items()})

    def _spans(self, embedded: np.ndarray, width: int) -> np.ndarray:
        """The embedded bytes under each place of a filter, one row per place."""
        flat = embedded.reshape(len(embedded), -1)
        view = np.lib.stride_tricks.sliding_window_view(flat, width * EMBEDDING, axis=1)
        return np.ascontiguousarray(view[:, ::EMBEDDING])

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Strongest response per filter, and where it was, for each window."""
        embedded = self.weights["embedding"][windows]
        pooled, places = [], []
        for width in WIDTHS:
            found = self._spans(embedded, width) @ self.weights[f"filter{width}"]
            places.append(found.argmax(axis=1))
            pooled.append(found.max(axis=1) + self.weights[f"bias{width}"])
        return np.maximum(np.concatenate(pooled, axis=1), 0), places

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Probability of each language for each window of bytes."""
        embedded = self.weights["embedding"][windows]
        pooled = [
            (self._spans(embedded, w) @ self.weights[f"filter{w}"]).max(axis=1) + self.weights[f"bias{w}"]
            for w in WIDTHS
        ]
        return self._softmax(np.maximum(np.concatenate(pooled, axis=1), 0))

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        scores = features @ self.weights["out"] + self.weights["bias"]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean cross-entropy for each weight."""
        features, places = self.responses(windows)
        error = self._softmax(features)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        grads = {"out": features.T @ error, "bias": error.sum(axis=0)}
        back = (error @ self.weights["out"].T) * (features > 0)
        grads["embedding"] = np.zeros_like(self.weights["embedding"])
        rows = np.arange(len(windows))[:, None]
        for k, width in enumerate(WIDTHS):
            part = back[:, k * FILTERS : (k + 1) * FILTERS]
            # Only the bytes under the strongest response take part.
            under = windows[rows[..., None], places[k][..., None] + np.arange(width)]
            inputs = self.weights["embedding"][under].reshape(*part.shape, -1)
            grads[f"filter{width}"] = np.einsum("nf,nfi->if", part, inputs)
            grads[f"bias{width}"] = part.sum(axis=0)
            moved = part[..., None] * self.weights[f"filter{width}"].T[None]
            np.add.at(grads["embedding"], under.ravel(), moved.reshape(-1, EMBEDDING))
        return grads


def text_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts into windows of ``WINDOW`` bytes, the last one filled with zeros.

    Returns the windows and the number of windows per text.
    """
    lengths = np.diff(offsets)
    many = -(-lengths // WINDOW)
    begin = np.repeat(offsets[:-1], many) + counted_from(many) * WINDOW
    stop = np.repeat(offsets[1:], many)
    at = begin[:, None] + np.arange(WINDOW)
    padded = np.append(data, np.uint8(0))
    return padded[np.where(at < stop[:, None], at, len(data))], many


def train(texts: list[str], languages: list[str]) -> ByteNetwork:
    """Fit a network to texts and their languages with Adam, the same way each time."""
    names = sorted(set(languages))
    windows, many = text_windows(*utf8(pa.array(texts, pa.string())))
    labels = np.repeat([names.index(x) for x in languages], many)
    network = ByteNetwork.fresh(names)
    draw, step = np.random.default_rng(11), 0
    first = {k: np.zeros_like(v) for k, v in network.weights.items()}
    second = {k: np.zeros_like(v) for k, v in network.weights.items()}
    for _ in range(EPOCHS):
        order = draw.permutation(len(labels))
        for k in range(0, len(order), BATCH):
            step += 1
            some = order[k : k + BATCH]
            for name, grad in network.gradients(windows[some], labels[some]).items():
                first[name] += 0.1 * (grad - first[name])
                second[name] += 0.001 * (grad * grad - second[name])
                scale = np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8
                network.weights[name] -= RATE * first[name] / (1 - 0.9**step) / scale
    return network


def shuffled(text: str, draw: np.random.Generator) -> str:
    """The text with its letters dealt anew to the places of letters."""
    letters = np.array([c for c in text if c.isalpha()], object)
    order = iter(draw.permutation(letters).tolist())
    return "".join(next(order) if c.isalpha() else c for c in text)


def train_on(
    docs: DataFrame, most: int = TEXTS_PER_LANGUAGE, with_noise: bool = False
) -> ByteNetwork | None:
    """Train on a piece of up to ``most`` texts per ``lang``, chosen by a hash.

    Rows without text or language are left out; without any other there is no
    network. The pieces lie anywhere in their texts. The texts of the smallest
    hashes are chosen. Texts are counted per language first, so that only those
    of hashes small enough to matter are ranked, however common a language is.
    """
    chosen = F.xxhash64("doc_id")
    place = F.pmod(chosen, F.greatest(F.length("text") - PIECE_CHARS, F.lit(1))).cast("int") + 1
    piece = F.substring(F.col("text"), place, F.lit(PIECE_CHARS))
    ranked = Window.partitionBy("lang").orderBy("chosen", "doc_id")
    docs = docs.select("doc_id", "lang", "text")
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    # One row per language, as many as the network has outputs.
    counts = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("texts"))
    # Hashes are spread evenly, so about four times as many as needed pass.
    small = (chosen / F.lit(2.0**64) + 0.5) * F.col("texts") < 4 * most
    sample = (
        labelled.join(F.broadcast(counts), "lang")
        .filter(small)
        .select("doc_id", "lang", chosen.alias("chosen"), piece.alias("text"))
        .withColumn("rank", F.row_number().over(ranked))
        .filter(F.col("rank") <= most)
        .orderBy("lang", "rank")
        .collect()
    )
    if not sample:
        return None
    texts, names = [r["text"] for r in sample], [r["lang"] for r in sample]
    if with_noise:
        draw = np.random.default_rng(13)
        texts += [shuffled(text, draw) for text in texts]
        names += [UNKNOWN] * len(names)
    return train(texts, names)


def identify(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from the whole texts alone.

    Texts that are null or have no letter get ``und`` and score 0, and so does
    every text without a network. Columns of ``docs`` with these names are
    replaced.
    """
    docs = docs.drop("lang_pred", "score")
    at = docs.columns.index("text")
    names = np.array([*(network.languages if network else []), UNKNOWN], object)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=1 << 19):
            letters = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False)
            best, score = np.full(len(letters), len(names) - 1), np.zeros(len(letters))
            if network and letters.any():
                windows, many = text_windows(*utf8(batch.column(at)))
                chances = np.concatenate(
                    [network.probabilities(windows[k : k + 64]) for k in range(0, len(windows), 64)]
                )
                some = np.flatnonzero(many)
                sums = np.add.reduceat(chances, (np.cumsum(many) - many)[some], axis=0, dtype=np.float64)
                means = sums / many[some][:, None]
                best[some], score[some] = means.argmax(axis=1), np.minimum(means.max(axis=1), 1)
                best[~letters], score[~letters] = len(names) - 1, 0
            columns = [*batch.columns[:-1], pa.array(names[best], pa.string()), pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "lang_pred", "score"])

    has_letter: Column = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    schema = StructType([*docs.schema.fields]).add("lang_pred", "string").add("score", "double")
    return docs.select("*", has_letter.alias("_has_letter")).mapInArrow(predict, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of their labels.

    Documents whose ``crc32(doc_id)`` leaves 1 when divided by 3 are held out.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = documents(spark, folder).withColumn("held_out", held_out)
    network = train_on(docs.filter(~F.col("held_out")))
    return identify(docs.select("doc_id", "held_out", "text"), network).drop("text")
