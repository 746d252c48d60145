"""Token files: the ids of a corpus, in document order, as wavelet matrices.

A file is Parquet with zstd, written by one task and holding consecutive
documents. Each row is one shard: its documents, where they end, and the bit
planes of all their ids. Spark writes and commits the files, so they can lie
in any store that Spark reaches and a lost executor leaves no half file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterkit.llm.arrow import slices
from rosterkit.llm.tables import documents
from rosterkit.llm.tokens import encoder, tokenizer_file
from rosterkit.llm.wavelet import WaveletMatrix
from rosterkit.sources.tables import run_folder

# Ids after which a shard ends at the next document.
SHARD_IDS = 1 << 20
FILE_SCHEMA = "first_id long, doc_ids array<long>, ends array<long>, n_ids long, planes array<binary>"
DIGEST_SCHEMA = "doc_id long, first_id long, before long, n_tokens long, ids_crc32 long"


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, bits: int = 16
) -> None:
    """Encode ``doc_id``, ``text`` and write token files in ascending ``doc_id`` order.

    Null and empty texts hold the end id alone. ``bits`` must hold every id of
    the tokenizer. Other columns of ``docs`` are ignored.
    """

    def shard(doc_ids: list, parts: list, sizes: list) -> pa.RecordBatch:
        ids = np.concatenate(parts)
        if int(ids.max()) >> bits:
            raise ValueError(f"an id does not fit into {bits} bits")
        planes = [p.tobytes() for p in WaveletMatrix.build(ids, bits).planes]
        row = {
            "first_id": [doc_ids[0][0]], "doc_ids": [np.concatenate(doc_ids)],
            "ends": [np.cumsum(np.concatenate(sizes))], "n_ids": [len(ids)], "planes": [planes],
        }
        return pa.RecordBatch.from_pydict(row)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = encoder(tokenizer, end_id).encode
        doc_ids, parts, sizes, held = [], [], [], 0
        for batch in slices(batches):
            ids, offsets = encode_texts(batch.column(1))
            doc_ids.append(batch.column(0).to_numpy(zero_copy_only=False))
            parts.append(ids)
            sizes.append(np.diff(offsets))
            held += len(ids)
            if held >= SHARD_IDS:
                yield shard(doc_ids, parts, sizes)
                doc_ids, parts, sizes, held = [], [], [], 0
        if held:
            yield shard(doc_ids, parts, sizes)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, FILE_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The shards of token files, one row each."""
    return spark.read.schema(FILE_SCHEMA).parquet(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id`` and ``ids`` (end id included) of every document, from the files."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ends, _, ids in _shards(batches):
            cuts = pa.array(np.concatenate([[0], ends]), pa.int32())
            lists = pa.ListArray.from_arrays(cuts, pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids), lists], ["doc_id", "ids"])

    return read_token_files(spark, path).mapInArrow(decode, "doc_id long, ids array<int>")


def count_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Occurrences of one id per shard, counted on the bit planes."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            n = WaveletMatrix(row["n_ids"], row["planes"]).rank(token, row["n_ids"])
            yield pa.RecordBatch.from_pydict({"first_id": [row["first_id"]], "n": [n]})

    return read_token_files(spark, path).mapInArrow(count, "first_id long, n long")


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            ids = WaveletMatrix(row["n_ids"].as_py(), row["planes"].as_py()).ids()
            doc_ids, ends = (row[k].values.to_numpy() for k in ("doc_ids", "ends"))
            yield doc_ids, ends, row["first_id"].as_py(), ids


def read_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per document of token files: ``start`` (ids of all documents before it),
    ``n_tokens`` and the unsigned CRC-32 of its ids as little-endian 32-bit
    integers, all taken from the decoded files."""

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ends, first_id, ids in _shards(batches):
            raw, starts = memoryview(ids.astype("<u4").tobytes()), np.concatenate([[0], ends[:-1]])
            crcs = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (doc_ids, np.full(len(ends), first_id), starts, ends - starts)]
                + [pa.array(crcs, pa.int64())],
                ["doc_id", "first_id", "before", "n_tokens", "ids_crc32"],
            )

    shards = read_token_files(spark, path)
    # One row per shard: a thousandth of the documents or less.
    earlier = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    shifts = shards.select(
        "first_id", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("shift")
    )
    return shards.mapInArrow(digest, DIGEST_SCHEMA).join(shifts, "first_id").select(
        "doc_id", (F.col("before") + F.col("shift")).alias("start"), "n_tokens", "ids_crc32"
    )


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token files in the shared folder and read them back.

    The files stay for later readers, since the result is read from them.
    """
    path = run_folder(spark, "token-files")
    write_token_files(documents(spark, folder), path, tokenizer_file("byte_bpe_50k.json", tokenizers))
    return read_digests(spark, path)
