"""Operators over the salary update feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterkit.functions.text import column

MICROS_PER_HOUR = 3_600_000_000


def dedupe_updates(updates: DataFrame, id_col: str = "update_id") -> DataFrame:
    """One row per update id; rows sharing an id are redelivered copies.

    Copies are combined on the map side before the shuffle.
    """
    return updates.dropDuplicates([id_col])


def delay_micros(received: str | Column, effective: str | Column) -> Column:
    """Microseconds between two timestamps."""
    return F.unix_micros(column(received)) - F.unix_micros(column(effective))


def late_updates(
    updates: DataFrame,
    delay_hours: float = 48.0,
    *,
    id_col: str = "update_id",
    effective: str = "updated_at",
    received: str = "received_at",
) -> DataFrame:
    """Updates that arrived more than ``delay_hours`` after taking effect.

    Each update id once; ``delay_hours`` in the output is the delay as a
    fraction of hours. The comparison is on whole microseconds. Copies of an
    update are equal, so the few late rows are found first and only they are
    shuffled to drop copies.
    """
    limit = int(round(delay_hours * MICROS_PER_HOUR))
    delay = delay_micros(received, effective)
    late = updates.select(id_col, effective, received).filter(delay > F.lit(limit))
    return (
        dedupe_updates(late, id_col)
        .select(
            column(id_col),
            column(effective),
            column(received),
            (delay / F.lit(float(MICROS_PER_HOUR))).alias("delay_hours"),
        )
    )


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(column(ts)) / F.lit(86_400_000_000)).cast("int")
    )


HOUR_MICROS = 3_600_000_000


def value_periods(
    updates: DataFrame,
    keys: Sequence[str],
    *,
    value: str = "salary",
    id_col: str = "update_id",
    effective: str = "updated_at",
    bucket_micros: int = HOUR_MICROS,
) -> DataFrame:
    """The period in which each update's value was in force.

    Updates with a null value are skipped, each id counts once. Per key (null
    equal to null), updates are ordered by ``(effective, id)``: ``valid_from``
    is the update's own time, ``valid_to`` the time of the next one, null for
    the last, and ``is_current`` marks the last.

    The ordering runs in two levels so that one player with a huge history is
    not ranked in one task. Updates are first ordered within windows of one
    key and one time bucket (``bucket_micros``, an hour by default), which
    gives the next update for all but the last update of each bucket. Those
    last updates, one per key and bucket, are then ordered per key, and each
    takes the first update time of the key's next non-empty bucket. In that
    second step every other update is a group of its own, so one pass over
    the feed serves both.
    """
    rows = dedupe_updates(updates.filter(column(value).isNotNull()), id_col)
    ts = column(effective)
    bucket = F.floor(F.unix_micros(ts) / F.lit(bucket_micros))
    key_cols = [column(k) for k in keys]
    in_bucket = Window.partitionBy(*key_cols, F.col("_bucket")).orderBy(ts, column(id_col))
    whole_bucket = in_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = (
        rows.withColumn("_bucket", bucket)
        .withColumn("_next", F.lead(ts).over(in_bucket))
        .withColumn("_has_next", F.lead(column(id_col)).over(in_bucket).isNotNull())
        .withColumn("_first", F.first(ts).over(whole_bucket))
    )
    settled = F.when(F.col("_has_next"), column(id_col))
    across = Window.partitionBy(*key_cols, settled).orderBy("_bucket")
    return (
        ranked.withColumn("_later", F.lead("_first").over(across))
        .withColumn("_has_later", F.lead("_bucket").over(across).isNotNull())
        .select(
            column(id_col),
            *key_cols,
            column(value),
            ts.alias("valid_from"),
            F.when(F.col("_has_next"), F.col("_next")).otherwise(F.col("_later")).alias("valid_to"),
            (~F.col("_has_next") & ~F.col("_has_later")).alias("is_current"),
        )
    )
