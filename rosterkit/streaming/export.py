"""Streaming export of enriched players into continent folders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rosterkit.operators.lookup import enrich_players
from rosterkit.sources.csv import CSV_WRITE


def start_continent_export(
    players: DataFrame,
    lookup: DataFrame,
    output: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append streaming player rows, with continent, to CSV folders by continent.

    The layout is that of the batch export: ``continent=<code>/`` folders with
    a header in every file, null continents in the default folder. The file
    sink records each committed batch in ``output/_spark_metadata``, and
    readers of ``output`` see only committed files, so a batch replayed after
    a restart is never seen twice.
    """
    enriched = enrich_players(players, lookup)
    writer = (
        enriched.writeStream.format("csv")
        .options(**CSV_WRITE)
        .partitionBy("continent")
        .option("checkpointLocation", checkpoint)
        .option("path", output)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "10 seconds"
    )
    return writer.start()
