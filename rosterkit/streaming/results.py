"""Results of a running stream, compacted while it goes on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.sources.parts import PartStore
from rosterkit.streaming.sinks import BATCH, latest_rows

BASE, BATCHES = "base", "batches"


class StreamResults:
    """The current result of an update-mode stream: a base and the batches after it.

    Each batch holds the groups it changed. After every ``compact_after``
    batches, base and batches become one new base with the latest row of each
    group, so a read scans as many rows as there are groups and recent changes,
    however long the stream has run. The stream's own thread compacts between
    two batches, so there is one writer, while any number of readers see the
    result as of one finished batch.

    ``root`` belongs to the stream's checkpoint: batches are known by their
    numbers, and one that is repeated after a restart changes nothing.
    """

    def __init__(
        self, spark: SparkSession, root: str, keys: Sequence[str], schema: str, compact_after: int = 20
    ) -> None:
        self.spark, self.store = spark, PartStore(spark, root)
        self.keys, self.schema, self.compact_after = list(keys), f"{schema}, {BATCH} long", compact_after

    def write(self, changed: DataFrame, batch_id: int) -> None:
        """Store the groups that a batch changed; a function for ``foreachBatch``."""
        state = self.store.state()
        if not state.applied or batch_id > int(state.applied[-1]):
            # The rows of a batch are few; one file holds them.
            rows = changed.repartition(1).withColumn(BATCH, F.lit(batch_id).cast("long"))
            batches = [*state.parts.get(BATCHES, ()), *self.store.write(rows)]
            state = self.store.commit(state, {**state.parts, BATCHES: batches}, [str(batch_id)])
        if len(state.parts[BATCHES]) >= self.compact_after:
            self.compact()

    def compact(self) -> None:
        """Replace the base and all batches by a new base.

        What the compaction before this one replaced is removed first. What
        this one replaces stays until the next, for reads that have begun.
        """
        self.store.remove_unused()
        state = self.store.state()
        if state.parts.get(BATCHES):
            base = self.read().withColumn(BATCH, F.lit(int(state.applied[-1])).cast("long"))
            self.store.commit(state, {BASE: self.store.write(base), BATCHES: []}, state.applied)

    def read(self) -> DataFrame:
        """Each group once, as it stood after the last finished batch."""
        parts = self.store.state().parts
        rows = self.store.read([*parts.get(BASE, ()), *parts.get(BATCHES, ())], self.schema)
        return latest_rows(rows, self.keys)
