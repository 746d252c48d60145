"""Near-duplicate vectors by cosine, found by a subspace pigeonhole join.

Unit vectors are rotated and cut into blocks. Two vectors within squared
distance d of each other are within d / blocks in at least one block, so each
block is range-joined under that share of the distance: its leading coordinate
puts the vectors into slabs as wide as the range, and only slabs side by side
meet. Every pair within range in some block is then checked in full, and
counted only in the block where the two are closest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.llm.components import components
from rosterkit.llm.tables import stored
from rosterkit.sources.tables import read_table

BLOCKS = 4
# Vectors of one slab that meet in one task; larger slabs take several tasks.
TASK_VECTORS = 32_768
# Distances compared at once, and pairs checked at once.
TILE, CHECKED = 4_000_000, 100_000
# Rounding allowed when pairs are picked by 32-bit distances.
SLACK = 1e-5


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation of ``size`` dimensions."""
    q, r = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def unit_vectors(vectors: pd.Series) -> list[np.ndarray | None]:
    """Rotated unit vectors; None for null, zero and non-finite ones."""
    found, turns = [], {}
    for v in vectors:
        v = None if v is None else np.array(v, np.float64)
        largest = 0.0 if v is None or not len(v) else float(np.abs(v).max())
        if not np.isfinite(largest) or not largest:
            found.append(None)
            continue
        v = v / largest
        turn = turns.setdefault(len(v), rotation(len(v)))
        found.append(v / np.sqrt(v @ v) @ turn)
    return found


class Joined:
    """Links found in one slab: how many per vector, and a forest over them."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.ids, self.sizes = ids, sizes
        self.links, self.root = np.zeros(len(ids), np.int64), np.arange(len(ids))

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        np.add.at(self.links, a, self.sizes[b])
        np.add.at(self.links, b, self.sizes[a])
        while len(a):
            a, b = self.root[a], self.root[b]
            low, high = np.minimum(a, b), np.maximum(a, b)
            np.minimum.at(self.root, high, low)
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]
            open_ = self.root[a] != self.root[b]
            a, b = a[open_], b[open_]

    def rows(self) -> pd.DataFrame:
        some = self.links > 0
        return pd.DataFrame(
            {"vec_id": self.ids[some], "links": self.links[some], "near": self.ids[self.root[some]]}
        )


def _join(slab: pd.DataFrame, least: float) -> pd.DataFrame:
    """All links of vectors that are closest in the slab's block."""
    block, budget = int(slab["block"].iloc[0]), 2 * (1 - least) / BLOCKS
    # A vector may stand on both sides; it has one place among the results.
    slab = slab.sort_values("vec_id", ignore_index=True)
    ids, at = np.unique(slab["vec_id"].to_numpy(), return_index=True)
    place = np.searchsorted(ids, slab["vec_id"].to_numpy())
    full = np.stack(slab["unit"].to_numpy())[at]
    cuts = np.linspace(0, full.shape[1], BLOCKS + 1).astype(int)
    part = full[:, cuts[block] : cuts[block + 1]].astype(np.float32)
    norms = (part * part).sum(axis=1)
    left = place[(slab["side"] == 0).to_numpy()]
    right, guest = place[(slab["side"] > 0).to_numpy()], (slab["side"][slab["side"] > 0] == 2).to_numpy()
    found = Joined(ids, slab["size"].to_numpy()[at])
    if not len(left) or not len(right):
        return found.rows()
    step = max(1, TILE // len(right))
    for k in range(0, len(left), step):
        some = left[k : k + step]
        distance = norms[some][:, None] + norms[right] - 2 * (part[some] @ part[right].T)
        x, y = np.nonzero(distance <= budget + SLACK)
        # Two vectors at home in the slab meet twice; keep one of the two.
        once = guest[y] | (some[x] < right[y])
        x, y = some[x[once]], right[y[once]]
        for c in range(0, len(x), CHECKED):
            a, b = x[c : c + CHECKED], y[c : c + CHECKED]
            linked = np.einsum("ij,ij->i", full[a], full[b]) >= least
            a, b = a[linked], b[linked]
            # The block of the least exact share is within the budget, so it picks the pair.
            shares = np.add.reduceat((full[a] - full[b]) ** 2, cuts[:-1], axis=1)
            first = shares.argmin(axis=1) == block
            found.add(a[first], b[first])
    return found.rows()


def near_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is at least ``least`` and group them.

    ``vectors`` has ``vec_id`` (unique) and ``embedding``; other columns are
    ignored. Returns for each vector ``n_links`` (others linked directly),
    ``component_id`` (the smallest ``vec_id`` reachable by links) and ``kept``,
    true for that vector alone. Vectors that are null, zero, or hold null or
    non-finite components link with nothing, nor do vectors of other lengths.
    Equal vectors are joined as one and counted as many.
    """

    @F.pandas_udf("array<double>")
    def unit(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(unit_vectors(batch), dtype=object)

    every = vectors.select("vec_id", "embedding")
    classes = stored(
        every.filter(F.col("embedding").isNotNull() & ~F.exists("embedding", lambda x: x.isNull()))
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("size"))
    )
    units = stored(
        classes.select(F.col("first").alias("vec_id"), "size", unit("embedding").alias("unit")).filter(
            F.col("unit").isNotNull()
        )
    )
    parts = -(-units.count() // TASK_VECTORS) or 1
    width = (2 * (1 - least) / BLOCKS + 2 * SLACK) ** 0.5
    length = F.size("unit")
    blocks = units.withColumn("block", F.explode(F.array(*map(F.lit, range(BLOCKS))))).withColumn(
        "slab", F.floor(F.get("unit", F.floor(F.col("block") * length / BLOCKS).cast("int")) / width)
    )
    own = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    others = F.sequence(F.lit(0), F.lit(parts - 1))
    # Sides: 0 and 1 hold the slab's own vectors, 2 those of the slab before it.
    homes = blocks.withColumn("side", F.explode(F.array(F.lit(0), F.lit(1), F.lit(2)))).withColumn(
        "slab", F.col("slab") + (F.col("side") == 2).cast("int")
    )
    dealt = homes.withColumn("other", F.explode(others)).select(
        "block", "slab", "vec_id", "size", "unit", "side", length.alias("length"),
        F.when(F.col("side") == 0, own).otherwise(F.col("other")).alias("i"),
        F.when(F.col("side") == 0, F.col("other")).otherwise(own).alias("j"),
    )
    links = stored(
        dealt.groupBy("block", "slab", "length", "i", "j").applyInPandas(
            lambda slab: _join(slab, least), "vec_id long, links long, near long"
        )
    )
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    roots = components(links.select(F.col("vec_id").alias("a"), F.col("near").alias("b")))
    linked = (
        units.select("vec_id", "size")
        .join(counts, "vec_id", "left")
        .join(roots.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            F.col("vec_id").alias("first"), F.coalesce("root", "vec_id").alias("component"),
            (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links"),
        )
    )
    named = classes.join(linked, "first").select("embedding", "component", "n_links")
    component = F.coalesce("component", "vec_id")
    return every.join(named, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"),
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all ``embeddings`` with a cosine of 0.9 or more."""
    return near_vectors(read_table(spark, folder, "embeddings"))
