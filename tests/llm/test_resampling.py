"""Importance resampling against counting every run of words in plain Python."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rosterkit.llm import crc, resampling
from tests.llm.helpers import documents


def runs_of(text):
    text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    runs = [" ".join(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def plain_rows(docs, target, percent=5, seed=42):
    """Rows of (doc_id, n_features, weight, score, rank), in any order."""
    corpus, wanted = Counter(), Counter()
    for counts, texts in ((corpus, [t for _, t in docs]), (wanted, target)):
        for text in texts:
            counts.update(runs_of(text)[1])
    s, t = corpus.total(), wanted.total()
    found = []
    for doc_id, text in docs:
        words, runs = runs_of(text)
        gain = [
            math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000))))
            for b in runs
        ]
        score = None
        if doc_id is not None:
            h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
            score = sum(gain) + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        found.append([doc_id, len(runs), sum(gain), score, words >= 20 and doc_id is not None])
    order = sorted((r for r in found if r[4]), key=lambda r: (-r[3], r[0]))
    ranks = {id(r): k for k, r in enumerate(order[: len(order) * percent // 100], 1)}
    return Counter((*r[:4], ranks.get(id(r))) for r in found)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_resampling_equals_plain_python(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    docs, target = (spark.read.parquet(f"{folder}/{t}.parquet").collect() for t in ("documents", "benchmark"))
    found = resampling.resampled_documents(spark, folder)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {t for _, t in found.dtypes} == {"bigint"}
    assert Counter(map(tuple, found.collect())) == plain_rows(
        [(r["doc_id"], r["text"]) for r in docs], [r["text"] for r in target]
    )


def test_odd_rows(spark):
    texts = ["Cat, cat: DOG-dog " * 12, None, "", "é" * 70 + " x " * 30, "a b " * 300_000, "w" * 3_000_000 + " b"]
    texts += [f"word{k} é{k % 7} " * 15 for k in range(40)]
    docs = documents(spark, texts, extra=("weight", "score", "place", "rank", "_part"))
    docs = docs.unionByName(docs.limit(1).withColumn("doc_id", docs["doc_id"] * None)).repartition(5)
    target = spark.createDataFrame([(1, "the cat dog"), (2, None)], "item_id long, text string")
    found = resampling.resample(docs, target, percent=30)
    expected = plain_rows([*enumerate(texts), (None, texts[0])], ["the cat dog", None], percent=30)
    assert Counter(map(tuple, found.collect())) == expected
    assert resampling.resample(docs.limit(0), target).count() == 0
    assert resampling.resample(docs, target.limit(0)).count() == 47


def test_checksums_of_joined_spans():
    data = np.random.default_rng(1).integers(0, 256, 3000, dtype=np.uint8)
    cuts = np.array([0, 0, 1, 3, 60, 124, 125, 900, 3000])
    a, b = cuts[:-1], cuts[1:]
    sums = crc.checksums(data, a, b)
    assert sums.tolist() == [zlib.crc32(data[x:y]) for x, y in zip(a, b)]
    both = crc.joined(sums[:-1], sums[1:], (b - a)[1:])
    assert both.tolist() == [zlib.crc32(data[x:y]) for x, y in zip(a, b[1:])]


def test_frequent_runs_change_nothing():
    words = resampling.Words.of(pa.array(["The cat and the dog", "the cat", None]))
    plain = resampling.run_checksums(words, resampling.NONE_FREQUENT)
    hashes = np.concatenate([words.hashes, words.pairs()[1]])
    known, at = np.unique(hashes, return_index=True)
    frequent = resampling.FrequentRuns(known, np.concatenate([plain[0][1], plain[1][1]])[at])
    assert not len(frequent.find(hashes)[1])
    for (a, one), (b, other) in zip(plain, resampling.run_checksums(words, frequent)):
        assert a.tolist() == b.tolist() and one.tolist() == other.tolist()
