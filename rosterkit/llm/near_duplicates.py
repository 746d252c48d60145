"""Near-duplicate documents by word shingles, confirmed on their full sets.

Documents with equal sets become one. Sketches of the rest fall into buckets
by bands, and within a bucket every document is compared with one centre only:
the member that shares most buckets with others, such as the original among
its edited copies. That settles most groups. Where a bucket's members still
belong to different groups, all documents that such buckets connect are
compared with each other on their full sets, inside the tasks: only links that
join two groups leave a task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.llm.arrow import counted_from, slices
from rosterkit.llm.components import components
from rosterkit.llm.minhash import band_keys, set_key, shingle_sets, signature
from rosterkit.llm.tables import documents, stored

# Shingles of the documents in one block; a task compares two blocks.
BLOCK_SHINGLES = 500_000


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a key of the whole set, and the band keys.

    Documents without words have a null key and no bands.
    """

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch.column(1), words)
            keys = [set_key(s) if len(s) else None for s in sets]
            bands = [band_keys(signature(s)).view(np.int64) if len(s) else [] for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_key", "bands"],
            )

    kinds = "doc_id long, n_shingles long, set_key binary, bands array<long>"
    return docs.select("doc_id", "text").mapInArrow(sketch, kinds)


def full_sets(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and its whole set of shingle hashes."""

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [s.view(np.int64) for s in shingle_sets(batch.column(1), words)]
            columns = [batch.column(0), pa.array(found, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(sets, "doc_id long, shingles array<long>")


def shared_buckets(buckets: DataFrame) -> DataFrame:
    """Rows of ``key``, ``doc_id``, ``n`` whose key has another document, with
    ``weight``: how many meetings the document has over all its buckets."""
    sizes = buckets.groupBy("key").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    shared = stored(buckets.join(sizes, "key"))
    weights = shared.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    return shared.drop("size").join(weights, "doc_id")


def star_pairs(shared: DataFrame, percent: int) -> DataFrame:
    """Each document with the centre of each of its buckets, once per pair.

    Pairs whose sets differ too much in size to be alike are left out.
    """
    best = F.max(F.struct("weight", (-F.col("doc_id")).alias("low"), "n"))
    centres = shared.groupBy("key").agg(best.alias("c")).select(
        "key", (-F.col("c.low")).alias("b"), F.col("c.n").alias("n_b")
    )
    small, large = F.least("n", "n_b"), F.greatest("n", "n_b")
    return (
        shared.join(centres, "key")
        .filter((F.col("doc_id") != F.col("b")) & (100 * small >= percent * large))
        .select(F.col("doc_id").alias("a"), "b")
        .distinct()
    )


def confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full sets share ``percent`` of their union or more."""
    pairs = stored(pairs)
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stored(full_sets(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi"), words))
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("sb"))
    both = F.size(F.array_intersect("sa", "sb"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .select("a", "b", both.alias("both"), (F.size("sa") + F.size("sb")).alias("sizes"))
        .filter(100 * F.col("both") >= percent * (F.col("sizes") - F.col("both")))
        .select("a", "b")
    )


def joining_links(ids: np.ndarray, roots: np.ndarray, sets: pa.ListArray, percent: int) -> list[tuple[int, int]]:
    """Links between alike documents that join different groups.

    ``roots`` names each document's group so far. With the links found, all
    documents that are alike, directly or through others, are in one group.
    """
    sizes = sets.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    _, code = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    # The documents of each shingle, one shingle after another.
    holders = np.repeat(np.arange(len(ids)), sizes)[np.argsort(code, kind="stable")]
    many = np.bincount(code)
    begin = np.cumsum(many) - many
    root = np.unique(roots, return_inverse=True)[1]
    # Every pair of two groups has a member outside the largest group.
    largest = np.bincount(root).argmax()
    links = []
    for x in np.flatnonzero(root != largest).tolist():
        if root[x] == largest:
            continue
        own = code[ends[x] - sizes[x] : ends[x]]
        at = np.repeat(begin[own], many[own]) + counted_from(many[own])
        both = np.bincount(holders[at], minlength=len(ids))
        alike = 100 * both >= percent * (sizes[x] + sizes - both)
        joined, first = np.unique(root[alike], return_index=True)
        if len(joined) > 1:
            others = np.flatnonzero(alike)[first[joined != root[x]]]
            links += [(int(ids[x]), int(ids[y])) for y in others]
            root[np.isin(root, joined)] = largest if largest in joined else root[x]
    return links


def links_apart(
    meetings: DataFrame, texts: DataFrame, roots: DataFrame, docs: DataFrame, words: int, percent: int
) -> DataFrame:
    """Links that join groups among all documents connected by ``meetings``.

    A large set of connected documents is dealt into blocks, and every two
    blocks meet in a task of their own.
    """
    near = components(meetings)
    heads = near.select(F.col("root").alias("doc_id"), F.col("root").alias("cluster")).distinct()
    members = near.select(F.col("node").alias("doc_id"), F.col("root").alias("cluster")).unionByName(heads)
    members = stored(members.join(texts.select("doc_id", "n"), "doc_id"))
    parts = members.groupBy("cluster").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("parts"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    dealt = (
        members.join(parts, "cluster")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .filter("own <> other OR parts = 1")
        .join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select(
            "doc_id", "cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
            F.coalesce("root", "doc_id").alias("root"),
        )
    )
    sets = full_sets(docs.select("doc_id", "text").join(members.select("doc_id"), "doc_id", "left_semi"), words)

    def compare(table: pa.Table) -> pa.Table:
        ids, groups = (table.column(n).to_numpy() for n in ("doc_id", "root"))
        found = joining_links(ids, groups, table.column("shingles").combine_chunks(), percent)
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return dealt.join(sets, "doc_id").groupBy("cluster", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are alike, directly or through others.

    ``docs`` has ``doc_id`` (unique) and ``text``; other columns are ignored.
    Two documents are linked when the intersection of their sets of ``words``
    consecutive words holds ``percent`` of the union. Returns for each document
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable) and
    ``kept``, true for that document alone. Documents without words, null or
    empty, are linked with nothing and kept, and so are rows without a
    ``doc_id``; their ``component_id`` is null.
    """
    every = stored(sketches(docs, words))
    drawn = every.filter("doc_id IS NOT NULL")
    loose = every.filter("doc_id IS NULL").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True).alias("kept")
    )
    classes = drawn.filter("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first"))
    classes = stored(classes)
    texts = drawn.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").select(
        "doc_id", F.col("n_shingles").alias("n"), "bands"
    )
    shared = stored(shared_buckets(texts.select("doc_id", "n", F.explode("bands").alias("key"))))
    links = stored(confirmed(star_pairs(shared, percent), docs, words, percent))
    roots = components(links)

    # Buckets whose members are not one group yet may hide links between them.
    root = F.coalesce("root", "doc_id")
    grouped = shared.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    apart = grouped.groupBy("key").agg(
        F.min(root).alias("low"), F.max(root).alias("high"), F.min("doc_id").alias("b")
    )
    unsure = shared.join(apart.filter("low < high").select("key", "b"), "key")
    more = links_apart(unsure.select(F.col("doc_id").alias("a"), "b"), texts, roots, docs, words, percent)
    roots = components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))

    named = classes.join(roots.withColumnRenamed("node", "first"), "first", "left").select(
        "set_key", F.coalesce("root", "first").alias("component")
    )
    component = F.coalesce("component", "doc_id")
    return drawn.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    ).unionByName(loose)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all documents that share 85 % of their runs of three words."""
    return near_duplicates(documents(spark, folder), words=3, percent=85)
