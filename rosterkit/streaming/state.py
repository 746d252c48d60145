"""How the state of a running stream is split."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None = None) -> Iterator[None]:
    """Streams started inside keep their state in ``partitions`` parts.

    Every batch opens and stores each part of the state, however few rows it
    has, so parts beyond the cluster's cores only add to the time of a batch.
    There is one part per core by default, and never more than the session's
    shuffle partitions. A state that outgrows the memory of so many tasks needs
    more ``partitions``. The number holds for the life of the checkpoint, and a
    stream that is started again keeps the one it began with. Other work of
    the session, and what a stream does in ``foreachBatch`` with tables of the
    session, keeps the session's setting.
    """
    before = spark.conf.get(PARTITIONS)
    wanted = partitions or min(int(before), spark.sparkContext.defaultParallelism)
    spark.conf.set(PARTITIONS, str(wanted))
    try:
        yield
    finally:
        spark.conf.set(PARTITIONS, before)
