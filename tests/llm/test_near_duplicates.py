"""Near-duplicate groups against a comparison of all pairs."""

import random

import numpy as np

from rosterkit.llm import near_duplicates
from tests.llm.helpers import documents, rows


def all_pairs(texts, words, percent):
    """The smallest alike text reachable from each, by comparing every two."""
    sets = [{tuple(w[k : k + words]) for k in range(len(w) - words + 1)} for w in map(str.split, texts)]
    names = {s: k for k, s in enumerate(sorted(set().union(*sets)))}
    held = np.zeros((len(sets), len(names)), np.float32)
    for k, some in enumerate(sets):
        held[k, [names[s] for s in some]] = 1
    both, sizes = held @ held.T, held.sum(axis=1)
    alike = 100 * both >= percent * (sizes[:, None] + sizes - both)
    root = np.arange(len(sets))
    while True:
        least = np.where(alike, root, len(sets)).min(axis=1)
        if (least == root).all():
            return root.tolist()
        root = least


def test_edited_copies_without_their_original(spark, monkeypatch):
    # Invented words; two of a hundred are replaced in each copy.
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 70_000)
    draw = random.Random(4)
    original, texts = [f"w{k}" for k in range(100)], []
    for k in range(2000):
        copy = list(original)
        for at in draw.sample(range(100), 2):
            copy[at] = f"x{k}y{at}"
        texts.append(" ".join(copy))
    found = rows(near_duplicates.near_duplicates(documents(spark, texts), 3, 85), "doc_id", "component_id")
    assert [r[1] for r in found] == all_pairs(texts, 3, 85)
