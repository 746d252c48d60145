"""The quality network: gradients, odd texts, and accuracy on labels it never saw."""

import numpy as np
import pyarrow as pa
import pytest

from rosterkit.llm import quality
from rosterkit.llm.arrow import utf8
from tests.llm.helpers import documents, rows


def plain_chance(network, text):
    """The chance of one text, filter by filter and chunk by chunk."""
    data, w = text.encode() + b"\0\0\0", network.weights
    starts = [*range(0, len(data) - 3, quality.HALF)]
    ends = [min(s + 2 * quality.HALF, len(data) - 3) for s in starts]
    chunks = [*zip(starts, ends)][: max(len(starts) - 1, 1)]
    features = np.zeros(quality.FEATURES + 1)
    for start, end in chunks:
        best = [
            max(sum(w[f"filter{n}"][k, data[at + k], f] for k in range(n)) for at in range(start, end))
            for n in quality.WIDTHS for f in range(quality.FILTERS)
        ]
        features += [*np.maximum(np.array(best) + w["threshold"], 0), (end - start) / (2 * quality.HALF)]
    return 1 / (1 + np.exp(-(features / max(len(chunks), 1) @ w["out"] + w["bias"][0])))


def test_chances_equal_plain_loops():
    network = quality.QualityNetwork.fresh()
    texts = ["", "a", "é" * 64, "ab" * 64 + "c", "The cat. " * 70, "xyz" * 300]
    found = network.chances(*utf8(pa.array(texts)), network.pairs())
    assert found == pytest.approx([plain_chance(network, t) for t in texts], abs=1e-5)


def test_gradients_equal_differences():
    network = quality.QualityNetwork.fresh()
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    batch, labels = utf8(pa.array(["The cat sat. " * 30, "$$ %% " * 9, ""])), np.array([1, 0, 1])

    def loss():
        chance = network.chances(*batch, network.pairs())
        return -np.log(np.where(labels == 1, chance, 1 - chance)).mean()

    for name, grad in network.gradients(*batch, labels).items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        before = network.weights[name][at]
        network.weights[name][at] = before + 1e-2
        up = loss()
        network.weights[name][at] = before - 1e-2
        assert (up - loss()) / 2e-2 == pytest.approx(grad[at], rel=0.05, abs=1e-6)
        network.weights[name][at] = before


def test_odd_rows(spark):
    texts = ["Good words. " * 20, None, "", "$$$ ### " * 40, "long " * 400_000]
    docs = documents(spark, texts, extra=("score", "predicted", "quality", "held_out"))
    docs = docs.unionByName(docs.limit(1)).unionByName(docs.limit(1).withColumn("doc_id", docs["doc_id"] * None))
    labels = spark.createDataFrame(
        [(0, 1), (3, 0), (1, 1), (None, 1), (4, None), (9, 0)], "doc_id long, quality int"
    )
    network = quality.train_on(docs, labels)
    found = quality.score_quality(docs, network)
    assert found.columns == ["doc_id", "score", "predicted"]
    by_id = [(r["doc_id"], r["predicted"], 0 <= r["score"] <= 1) for r in found.collect()]
    assert len(by_id) == 7 and all(ok for *_, ok in by_id)
    assert {p for i, p, _ in by_id if i in (0, None)} == {1} and {p for i, p, _ in by_id if i == 3} == {0}
    # No label, no network; no rows, no scores.
    assert quality.train_on(docs, labels.limit(0)) is None
    assert {r[1] for r in rows(quality.score_quality(docs.filter("doc_id < 9"), None))} == {0.5}
    assert quality.score_quality(docs.limit(0), network).count() == 0


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    found = quality.document_quality(spark, folder)
    assert found.count() == 1000
    held = found.filter("held_out").join(labels, "doc_id").collect()
    assert len(held) > 80 and sum(r["predicted"] == r["quality"] for r in held) > 0.95 * len(held)
