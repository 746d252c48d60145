"""Streaming ingest of player files into a cleaned table and a quarantine."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from rosterkit.functions.text import blank_to_null
from rosterkit.operators.cleanse import PLAYER_COLUMNS, clean_table
from rosterkit.plans.jobs import QUARANTINE_REASONS
from rosterkit.sources.csv import literal_path, read_csv_by_header
from rosterkit.streaming.sinks import BATCH, read_batches, write_batch

# Files taken up at once; a backlog of more is worked off in several batches.
FILES_PER_BATCH = 1000


@dataclass(frozen=True)
class IngestPaths:
    output: str
    checkpoint: str

    @property
    def cleaned(self) -> str:
        return f"{self.output}/cleaned"

    @property
    def quarantine(self) -> str:
        return f"{self.output}/quarantine"

    @property
    def rejected_files(self) -> str:
        return f"{self.output}/rejected_files"


def quarantine_reason() -> F.Column:
    """The first missing required column's reason, null for complete rows."""
    reason = F.lit(None).cast("string")
    for col, why in reversed(QUARANTINE_REASONS):
        reason = F.when(F.col(col).isNull(), F.lit(why)).otherwise(reason)
    return reason


def _write_split(batch: DataFrame, paths: IngestPaths, batch_id: int) -> None:
    """Append a batch's complete rows, cleaned, and its incomplete rows with the reason.

    The batch is read once: it is cached while both outputs are cut from it.
    """
    batch = batch.withColumn("reason", quarantine_reason()).persist()
    try:
        good = batch.filter(F.col("reason").isNull()).drop("reason")
        write_batch(clean_table(good, continent=None), paths.cleaned, batch_id)
        write_batch(batch.filter(F.col("reason").isNotNull()), paths.quarantine, batch_id)
    finally:
        batch.unpersist()


def _start(
    stream: DataFrame,
    write: Callable[[DataFrame, int], None],
    paths: IngestPaths,
    available_now: bool,
    processing_time: str | None,
) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "10 seconds"
    )
    return writer.start()


def start_player_ingest(
    spark: SparkSession,
    source: str,
    schema: StructType,
    paths: IngestPaths,
    *,
    columns: Sequence[str] = PLAYER_COLUMNS,
    read_options: dict[str, str] | None = None,
    empty_is_null: bool = True,
    files_per_batch: int = FILES_PER_BATCH,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Clean players from Parquet files as they land in ``source`` and append them by batch.

    With ``empty_is_null`` empty text counts as null, as after a CSV round
    trip. Complete rows are cleaned as the batch ingest cleans them and go to
    ``paths.cleaned``; rows without a name or nationality go unchanged, with
    the reason, to ``paths.quarantine``. ``available_now`` processes what has
    landed and stops; otherwise the query runs on ``processing_time``.
    """
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .options(**(read_options or {}))
        .parquet(source)
        .select(*[blank_to_null(c).alias(c) if empty_is_null else F.col(c) for c in columns])
    )
    return _start(
        stream, lambda batch, number: _write_split(batch, paths, number), paths, available_now, processing_time
    )


def start_player_file_ingest(
    spark: SparkSession,
    source: str,
    paths: IngestPaths,
    *,
    required: Sequence[str] = PLAYER_COLUMNS,
    files_per_batch: int = FILES_PER_BATCH,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Clean player CSV files as they land in ``source``, each read by its own header.

    The stream follows the files' names; every batch of files is then read as
    the batch ingest reads them. So the columns may stand in any order, and a
    file lacking a required one is rejected whole and reported in
    ``paths.rejected_files`` with the names it lacks. Rows go where
    :func:`start_player_ingest` puts them, empty text counting as null. Files
    of no bytes are passed over. At most ``files_per_batch`` names are held at
    a time.
    """
    # The contents are never selected, so the stream itself opens no file.
    names = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(source)
        .select("path")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        landed = [literal_path(r["path"]) for r in batch.distinct().collect()]
        if not landed:
            return
        rows, rejected = read_csv_by_header(batch.sparkSession, landed, required)
        _write_split(rows.select(*[blank_to_null(c).alias(c) for c in required]), paths, batch_id)
        write_batch(rejected, paths.rejected_files, batch_id)

    return _start(names, write, paths, available_now, processing_time)


def _with_batch(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(BATCH, LongType(), True)])


def read_cleaned(
    spark: SparkSession, paths: IngestPaths, schema: StructType, columns: Sequence[str] = PLAYER_COLUMNS
) -> DataFrame:
    """The cleaned table written so far; ``schema`` is the source schema."""
    empty = spark.createDataFrame([], schema).select(*columns)
    cleaned = clean_table(empty, continent=None).schema
    return read_batches(spark, paths.cleaned, _with_batch(cleaned)).drop(BATCH)


def read_quarantine(
    spark: SparkSession, paths: IngestPaths, schema: StructType, columns: Sequence[str] = PLAYER_COLUMNS
) -> DataFrame:
    """The quarantined rows written so far, with their reason."""
    empty = spark.createDataFrame([], schema).select(*columns).withColumn("reason", quarantine_reason())
    return read_batches(spark, paths.quarantine, _with_batch(empty.schema)).drop(BATCH)


def read_rejected_files(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The files rejected so far, each with the required columns it lacks."""
    schema = f"source_file string, missing array<string>, {BATCH} long"
    return read_batches(spark, paths.rejected_files, schema).drop(BATCH)
