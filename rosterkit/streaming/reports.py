"""Streaming reports kept current as rows arrive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType

from rosterkit.functions.amounts import parse_amount
from rosterkit.functions.codes import strip_apostrophes
from rosterkit.operators.cleanse import clean_table
from rosterkit.operators.lookup import enrich_players
from rosterkit.operators.reports import ascending, descending, top_k
from rosterkit.operators.updates import utc_day
from rosterkit.streaming.results import StreamResults
from rosterkit.streaming.sinks import BATCH, foreach_batch_writer, latest_rows, read_batches
from rosterkit.streaming.state import state_partitions


COUNTS = "day date, continent string, updates long, total_salary decimal(30,2)"


def _start(
    frame: DataFrame,
    write: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool,
    processing_time: str | None,
    partitions: int | None,
) -> StreamingQuery:
    writer = (
        frame.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "10 seconds"
    )
    with state_partitions(frame.sparkSession, partitions):
        return writer.start()


def start_nationality_totals(
    players: DataFrame,
    lookup: DataFrame,
    changes: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Running total value per cleaned nationality over streaming player rows.

    Rows are enriched against the static lookup (broadcast) and cleaned; the
    state store holds one running sum per nationality, and every batch
    appends the totals it changed to ``changes``. ``partitions`` splits the
    state (:func:`state_partitions`).
    """
    cleaned = clean_table(enrich_players(players, lookup))
    totals = cleaned.groupBy("nationality").agg(F.sum("value").alias("total_value"))
    return _start(totals, foreach_batch_writer(changes, files=1), checkpoint, available_now, processing_time, partitions)


def current_top_countries(spark: SparkSession, changes: str, k: int = 3) -> DataFrame:
    """The ``k`` nationalities with the largest total value over all rows so far."""
    schema = f"nationality string, total_value decimal(30,2), {BATCH} long"
    log = read_batches(spark, changes, schema)
    current = latest_rows(log, ["nationality"]).withColumn(
        "total_value", F.col("total_value").cast(DoubleType())
    )
    return top_k(current, [descending("total_value"), ascending("nationality")], k)


def update_counts(spark: SparkSession, root: str, compact_after: int = 20) -> StreamResults:
    """A compacted store for the counts of :func:`start_update_counts_by_day`."""
    return StreamResults(spark, root, ["day", "continent"], COUNTS, compact_after)


def start_update_counts_by_day(
    updates: DataFrame,
    changes: str | StreamResults,
    checkpoint: str,
    *,
    allowed_lateness: str = "22 days",
    available_now: bool = True,
    processing_time: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Updates and their salary total per UTC day of effect and continent.

    Redeliveries are dropped by update id within the watermark, which trails
    the newest ``updated_at`` by ``allowed_lateness``; day groups older than
    the watermark are final and leave the state store. Every batch appends
    the groups it changed to ``changes``, a folder or a store that is compacted
    as it grows. Updates later than the watermark are
    not counted; :func:`updates_too_late` says how many there were.
    ``partitions`` splits the state (:func:`state_partitions`).
    """
    rows = (
        updates.withColumn("continent", strip_apostrophes("continent"))
        .withWatermark("updated_at", allowed_lateness)
        .dropDuplicatesWithinWatermark(["update_id"])
    )
    counts = rows.groupBy(F.window("updated_at", "1 day").alias("w"), "continent").agg(
        F.count(F.lit(1)).alias("updates"),
        F.sum(parse_amount("salary")).alias("total_salary"),
    )
    out = counts.select(
        utc_day(F.col("w.start")).alias("day"), "continent", "updates", "total_salary"
    )
    write = changes.write if isinstance(changes, StreamResults) else foreach_batch_writer(changes, files=1)
    return _start(out, write, checkpoint, available_now, processing_time, partitions)


def updates_too_late(query: StreamingQuery) -> int:
    """How many updates came after the watermark had passed them, and were left out.

    The number covers the batches whose progress the session still holds
    (``spark.sql.streaming.numRecentProgressUpdates``, 100 by default).
    """
    return sum(
        operator["numRowsDroppedByWatermark"]
        for progress in query.recentProgress
        for operator in progress["stateOperators"]
        if operator["operatorName"] == "dedupeWithinWatermark"
    )


def current_update_counts(spark: SparkSession, changes: str | StreamResults) -> DataFrame:
    """Per day and continent, the counts as of the last finished batch."""
    if isinstance(changes, StreamResults):
        latest = changes.read()
    else:
        latest = latest_rows(read_batches(spark, changes, f"{COUNTS}, {BATCH} long"), ["day", "continent"])
    return latest.withColumn("total_salary", F.col("total_salary").cast(DoubleType()))
