"""Reading corpus tables, cutting lineage and numbering rows without one big task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterkit.sources.tables import read_table, shared_folder

# Rows that one task numbers, on average.
NUMBERED_ROWS = 100_000


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of ``folder``."""
    return read_table(spark, folder, "documents")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's checkpoint folder.

    Lost executors cost no more than the tasks they ran, and a result that
    several later steps read is not computed again.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()


def numbered(
    df: DataFrame, groups: Sequence[str], by: Sequence[str], rows: int, name: str
) -> DataFrame:
    """Number the rows of each group without gaps from 0, as column ``name``.

    A group of any size is spread over buckets by a hash of the columns
    ``by``, together unique: rows are numbered within a bucket and the buckets' counts shift
    them. ``rows`` is the table's row count; it sets the number of buckets.
    """
    buckets = max(1, -(-rows // NUMBERED_ROWS))
    df = df.withColumn("_bucket", F.pmod(F.xxhash64(*by), F.lit(buckets)).cast("int"))
    inside = Window.partitionBy(*groups, "_bucket").orderBy(*by)
    if buckets == 1:
        return df.withColumn(name, F.row_number().over(inside).cast("long") - 1).drop("_bucket")
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = df.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_count"))
    shifts = counts.select(
        *groups, "_bucket", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_shift")
    )
    local = df.withColumn("_row", F.row_number().over(inside).cast("long") - 1)
    return (
        local.join(shifts, [*groups, "_bucket"])
        .withColumn(name, F.col("_row") + F.col("_shift"))
        .drop("_bucket", "_row", "_shift")
    )
