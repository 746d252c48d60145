"""Parquet tables and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PLAYER_ROWS = "player_rows"
COUNTRY_CONTINENTS = "country_continents"
SALARY_UPDATES = "salary_updates"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_spread(
    spark: SparkSession, folder: str, name: str, min_partitions: int | None = None
) -> DataFrame:
    """Read table ``name``, spread over at least ``min_partitions`` if given.

    A small file written as a few large row groups scans as a few tasks, which
    leaves most cores idle for text parsing. Callers who know that a table is
    small can ask for more: rows are then hash-partitioned by their file and
    position in it, so a retried task sends each row where it went before.
    Without ``min_partitions`` the scan is never shuffled.
    """
    df = read_table(spark, folder, name)
    if not min_partitions or df.rdd.getNumPartitions() >= min_partitions:
        return df
    return df.repartition(min_partitions, F.col("_metadata.file_path"), F.col("_metadata.row_index"))


def shared_folder(spark: SparkSession) -> str:
    """Return the folder every executor can reach: the session's ``spark.checkpoint.dir``.

    On a local master with no such setting, a fresh folder on this machine is
    made and registered as the checkpoint folder, since there every task runs
    on this machine. On a cluster the setting is required.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir is not set; set it to a folder all executors share"
        )
    folder = tempfile.mkdtemp(prefix="rosterkit-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` inside the shared folder."""
    return f"{shared_folder(spark)}/rosterkit/{job}-{uuid.uuid4().hex}"


@contextmanager
def staging_folder(spark: SparkSession) -> Iterator[str]:
    """A new folder in the shared folder for the tables that one run stages.

    It is removed with all it holds when the run ends, whether it failed or
    not, so nothing may read the staged tables afterwards.
    """
    path = run_folder(spark, "staging/run")
    try:
        yield path
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
