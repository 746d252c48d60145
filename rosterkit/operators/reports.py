"""Grouped reports and top-k rankings.

Grouped measures use hash aggregation with map-side partial aggregation, so a
group holding a third of the rows still sends one partial row per task.
Top-k over a whole table plans as ``TakeOrderedAndProject`` (each task keeps
its own k best rows; no full sort); top-k per group plans a partial group
limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from rosterkit.functions.codes import combine_americas
from rosterkit.functions.text import column


def descending(measure: str | Column) -> Column:
    return column(measure).desc_nulls_last()


def ascending(key: str | Column) -> Column:
    return column(key).asc_nulls_last()


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``; fewer when ``df`` is smaller."""
    return df.orderBy(*order).limit(k)


def ranked_top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """:func:`top_k` with a leading 1-based ``rank`` column.

    The ranking window runs over the at most ``k`` rows left by the limit.
    """
    best = top_k(df, order, k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias(rank), *best.columns)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of every group in ``order``, ranked 1 to k.

    The constant limit lets Spark keep only k rows per group in each task
    before the shuffle, so a huge group costs k rows per task to move.
    """
    w = Window.partitionBy(*[column(g) for g in group]).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)


def group_measures(df: DataFrame, by: str | Column, measures: Mapping[str, Column]) -> DataFrame:
    """One row per value of ``by`` (null is a group) with the named measures."""
    return df.groupBy(column(by)).agg(*[m.alias(n) for n, m in measures.items()])


def total(c: str) -> Column:
    """Sum of an amount column as double; null when every amount is null."""
    return F.sum(column(c)).cast(DoubleType())


def largest(c: str) -> Column:
    return F.max(column(c)).cast(DoubleType())


def mean(c: str) -> Column:
    return F.avg(column(c)).cast(DoubleType())


def with_combined_continent(df: DataFrame, continent: str = "continent") -> DataFrame:
    """Add ``combined_continent``: the continent with SA and NA as America."""
    return df.withColumn("combined_continent", combine_americas(continent))


def group_top_k(
    df: DataFrame, by: str, measure_name: str, measure: Column, k: int
) -> DataFrame:
    """The ``k`` groups of ``by`` with the largest measure, ties by key ascending.

    Null measures sort last and the null group competes like any other.
    """
    grouped = group_measures(df, by, {measure_name: measure})
    return top_k(grouped, [descending(measure_name), ascending(by)], k)


@dataclass(frozen=True)
class Report:
    """A top-k report: the ``k`` groups of ``dimension`` with the largest ``measure``.

    ``measure`` names a column of :func:`dimension_measures`.
    """

    name: str
    dimension: str
    measure: str
    k: int
    column: str


# Dimensions computed together by dimension_measures.
DIMENSIONS = ("nationality", "club", "combined_continent")


def dimension_measures(cleaned: DataFrame, continent: str = "continent") -> DataFrame:
    """Measures of every group of every dimension, in one scan and one shuffle.

    Each cleaned row is emitted once per dimension as ``(dimension, key, ...)``
    and the result is grouped by ``(dimension, key)``. Columns: ``dimension``,
    ``key``, ``total_value``, ``total_salary``, ``max_value``, ``avg_score``,
    ``players``.
    """
    keys = {
        "nationality": column("nationality"),
        "club": column("club"),
        "combined_continent": combine_americas(continent),
    }
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(d).alias("dimension"),
                    k.alias("key"),
                    column("value").alias("value"),
                    column("salary").alias("salary"),
                    column("score").alias("score"),
                )
                for d, k in keys.items()
            ]
        )
    )
    return (
        cleaned.select(rows.alias("r"))
        .select("r.*")
        .groupBy("dimension", "key")
        .agg(
            total("value").alias("total_value"),
            total("salary").alias("total_salary"),
            largest("value").alias("max_value"),
            mean("score").alias("avg_score"),
            F.count(F.lit(1)).alias("players"),
        )
    )


def report_rows(cleaned: DataFrame, reports: Sequence[Report], continent: str = "continent") -> DataFrame:
    """All ``reports`` over ``cleaned`` as rows ``(report, rank, key, measure)``.

    The groups are measured once by :func:`dimension_measures`; every group
    row is then paired with the reports of its dimension and ranked within
    each report, ties broken by key ascending with null last.
    """
    measured = dimension_measures(cleaned, continent)
    choices = F.array(
        *[
            F.struct(
                F.lit(r.name).alias("report"),
                F.lit(r.dimension).alias("dimension"),
                F.col(r.measure).alias("measure"),
                F.lit(r.k).alias("k"),
            )
            for r in reports
        ]
    )
    paired = measured.select(
        "key", F.explode(F.filter(choices, lambda c: c["dimension"] == F.col("dimension"))).alias("c")
    ).select("c.report", "key", "c.measure", "c.k")
    deepest = max(r.k for r in reports)
    w = Window.partitionBy("report").orderBy(descending("measure"), ascending("key"))
    return (
        paired.withColumn("rank", F.row_number().over(w))
        .filter((F.col("rank") <= deepest) & (F.col("rank") <= F.col("k")))
        .select("report", "rank", "key", "measure")
    )
