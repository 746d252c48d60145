"""Stable shards by jump consistent hashing.

A row's key and the number of shards decide its shard; no table of shards is
kept. When a shard is appended, it takes its even share of the rows and no
other row moves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.llm.arrow import mixed
from rosterkit.llm.tables import documents, numbered


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key, from 0 to ``shards`` - 1.

    Each key jumps forward through the shard counts at which it would have
    moved; its last jump below ``shards`` is its shard.
    """
    state = mixed(keys.astype(np.int64).view(np.uint64))
    shard = np.zeros(len(keys), np.int64)
    ahead = np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = ahead[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        ahead[moving] = ((shard[moving] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Column form of :func:`jump` for a bigint key; a null key goes to shard 0."""

    @F.pandas_udf("int")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for keys in batches:
            found = jump(keys.fillna(0).to_numpy(np.int64), shards)
            yield pd.Series(np.where(keys.isna(), 0, found).astype(np.int32))

    return place(key)


def assign_shards(df: DataFrame, key: str, shards: int, slot: str = "slot") -> DataFrame:
    """Add ``shard``, ``grown_shard`` (with one shard more) and a gapless slot.

    ``key`` is unique. Rows of a shard are numbered from 0 in parallel, so a
    shard may be larger than any task. An empty table stays empty.
    """
    placed = df.withColumn("shard", shard_of(F.col(key), shards)).withColumn(
        "grown_shard", shard_of(F.col(key), shards + 1)
    )
    return numbered(placed, ["shard"], [key], df.count(), slot)


def write_shards(df: DataFrame, path: str) -> None:
    """Write rows with a ``shard`` column as Parquet, one folder per shard."""
    df.write.partitionBy("shard").mode("overwrite").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in 16 shards, with its size and checksum.

    Text that is null counts as empty. The row ``doc_id`` and the number of
    shards decide the place (law ``key``).
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = documents(spark, folder).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(rows, "doc_id", 16).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
