"""Near vectors against all pairs, on invented vectors and a given table."""

import numpy as np
import pandas as pd
import pytest

from rosterkit.llm import vectors
from tests.llm.helpers import rows


def all_pairs(table, least=0.9):
    """Links and groups by comparing every two vectors."""
    good = {i: np.array(v, float) for i, v in table if v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    near = {i: set() for i, _ in table}
    for i, v in good.items():
        for j, w in good.items():
            if i < j and len(v) == len(w) and v @ w / np.sqrt(v @ v) / np.sqrt(w @ w) >= least:
                near[i].add(j)
                near[j].add(i)
    root = {}
    for i in sorted(near):
        todo = [i] if i not in root else []
        while todo:
            k = todo.pop()
            if k not in root:
                root[k] = i
                todo.extend(near[k])
    return [(i, len(near[i]), root[i], root[i] == i) for i in sorted(near)]


def test_matches_all_pairs(spark, monkeypatch):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 16))
    table = [(k, (centres[k % 12] + draw.normal(size=16) * 0.35).tolist()) for k in range(260)]
    table += [(300 + k, table[5][1]) for k in range(9)]
    table += [(400, None), (401, [0.0] * 16), (402, [float("nan")] * 16), (403, [None, 1.0]), (404, []),
              (405, [1.0, 2.0]), (406, [2.0, 4.0]), (407, [float("inf")] + [0.0] * 15), (408, [1e-30] * 16)]
    df = spark.createDataFrame(table, "vec_id long, embedding array<double>").selectExpr("*", "1 AS size", "2 AS unit")
    for most in (vectors.TASK_VECTORS, 100):
        monkeypatch.setattr(vectors, "TASK_VECTORS", most)
        assert rows(vectors.near_vectors(df)) == all_pairs(table)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_given_table(spark, data_root, scale):
    found = rows(vectors.near_duplicate_vectors(spark, f"{data_root}/{scale}"))
    table = spark.read.parquet(f"{data_root}/{scale}/embeddings.parquet").select("vec_id", "embedding")
    assert found == all_pairs([tuple(r) for r in table.collect()])


@pytest.mark.parametrize("over", [-2e-5, -1e-7, 0.0, 5e-6, 1.5e-5, 3e-5])
def test_links_at_the_edge_of_a_block_count_once(over):
    # Rotated vectors that differ in their first two blocks only, near the share of a block.
    apart = np.zeros(64)
    apart[0], apart[16] = (0.05 + over) ** 0.5, 0.2
    middle = np.zeros(64)
    middle[40] = (1 - apart @ apart / 4) ** 0.5
    units = [middle + apart / 2, middle - apart / 2]
    links = 0
    for block in range(vectors.BLOCKS):
        slab = pd.DataFrame({"vec_id": [1, 2], "size": 1, "unit": units, "block": block})
        both = pd.concat([slab.assign(side=0), slab.assign(side=1)])
        links += vectors._join(both, 0.9)["links"].sum()
    assert links == 2


def test_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vectors.near_vectors(df).count() == 0
