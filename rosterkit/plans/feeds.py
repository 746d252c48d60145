"""Queries over the salary update feed alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterkit.operators import updates as up
from rosterkit.operators.cleanse import PLAYER_KEYS
from rosterkit.plans import base
from rosterkit.plans.base import KEYED_UPDATES_SQL, SQL_KEYS

# Default allowed delay between an update taking effect and its arrival.
LATE_AFTER_HOURS = 48.0


def update_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each salary update once: redelivered copies share their update id."""
    return up.dedupe_updates(base.salary_updates(spark, folder))


UPDATE_DEDUP_SQL = "SELECT DISTINCT * FROM salary_updates"


def late_updates(spark: SparkSession, folder: str, delay_hours: float = LATE_AFTER_HOURS) -> DataFrame:
    """Updates that arrived more than ``delay_hours`` after they took effect."""
    return up.late_updates(base.salary_updates(spark, folder), delay_hours)


LATE_UPDATES_SQL = f"""
SELECT DISTINCT update_id, updated_at, received_at,
  (epoch_us(received_at) - epoch_us(updated_at)) / 3600000000.0 AS delay_hours
FROM salary_updates
WHERE epoch_us(received_at) - epoch_us(updated_at) > {int(LATE_AFTER_HOURS * 3_600_000_000)}
"""


def salary_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's salary history from the updates, with validity periods."""
    return up.value_periods(base.keyed_updates(spark, folder), list(PLAYER_KEYS))


SALARY_TIMELINE_SQL = f"""
SELECT update_id, {SQL_KEYS}, salary, updated_at AS valid_from,
  lead(updated_at) OVER w AS valid_to,
  lead(update_id) OVER w IS NULL AS is_current
FROM (SELECT DISTINCT * FROM ({KEYED_UPDATES_SQL}) WHERE salary IS NOT NULL)
WINDOW w AS (PARTITION BY {SQL_KEYS} ORDER BY updated_at, update_id)
"""
