"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.llm.tables import stored


def _hooked(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang neighbours of each node onto the smallest of them.

    With ``larger`` the neighbours above a node move; otherwise the node and
    its neighbours below it. Both keep every component connected.
    """
    around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    if larger:
        around = around.unionByName(around.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    moved = around.join(least, "a")
    if larger:
        moved = moved.filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = moved.select("b", "root").unionByName(least.select(F.col("a").alias("b"), "root"))
        moved = moved.select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.filter("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Root of every linked node: columns ``node`` and ``root``.

    ``links`` has bigint columns ``a`` and ``b``; direction, repeats and links
    of a node to itself do not matter. The root is the smallest node reachable;
    roots and nodes without links have no row. Links are redirected to ever
    smaller nodes until all of a component's nodes hang on its root, which
    takes a few rounds even for long chains. Nothing is collected.
    """
    edges = stored(links.select("a", "b").filter("a <> b").distinct())
    before = None
    while True:
        state = edges.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64(F.greatest("a", "b"), F.least("a", "b")).cast("decimal(38,0)"))
        ).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        edges = stored(_hooked(_hooked(edges, larger=True), larger=False))
