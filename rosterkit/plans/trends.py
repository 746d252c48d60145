"""The project's reports on every dated player file, kept as a history."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.operators.cleanse import PLAYER_COLUMNS, clean_table
from rosterkit.operators.lookup import enrich_players
from rosterkit.operators.reports import Report, report_rows
from rosterkit.plans import base
from rosterkit.plans.base import (
    sql_amount,
    sql_combined,
    sql_no_apostrophes,
    sql_no_whitespace,
    sql_text,
    sql_whole_number,
)
from rosterkit.plans.history import file_dates
from rosterkit.sources.parts import PartStore
from rosterkit.sources.tables import read_table, run_folder

REPORTS = (
    Report("top_countries", "nationality", "total_value", 3, "nationality"),
    Report("club_with_top_player", "club", "max_value", 1, "club"),
    Report("top_clubs", "club", "total_value", 5, "club"),
    Report("best_continent", "combined_continent", "avg_score", 1, "combined_continent"),
)
RANKS = "report string, rank int, key string, measure double"
ENTRIES = f"delivered_on date, {RANKS}, previous_rank int"
EVERY_GROUP = (1 << 31) - 1


class ReportHistory:
    """Report rows of all files, and the ranks of all groups in the latest one.

    The stored ranks show where an entry stood before, even when it was not
    among the top, so a new file is compared without reading older ones.
    """

    def __init__(self, spark: SparkSession, root: str, reports: Sequence[Report] = REPORTS) -> None:
        self.spark, self.store, self.reports = spark, PartStore(spark, root), reports

    def load(self, lines: DataFrame, lookup: DataFrame, delivered_on: datetime.date) -> bool:
        """Append the reports on one complete player file.

        Of several lines of a player the last one counts. Files come in order
        of their dates; one loaded before changes nothing, and False is returned.
        """
        state, date = self.store.state(), delivered_on.isoformat()
        if date in state.applied:
            return False
        if state.applied and date < state.applied[-1]:
            raise ValueError(f"the file of {date} comes after that of {state.applied[-1]}")
        last = lines.groupBy("player_id").agg(F.max_by(F.struct(*PLAYER_COLUMNS), "line_id").alias("line"))
        cleaned = clean_table(enrich_players(last.select("line.*"), lookup))
        everyone = [replace(report, k=EVERY_GROUP) for report in self.reports]
        ranks = self.store.write(report_rows(cleaned, everyone))
        before = self.store.read(state.parts.get("ranks", ()), RANKS).select(
            F.col("report").alias("old_report"), F.col("key").alias("old_key"), F.col("rank").alias("previous_rank")
        )
        shown = F.lit(False)
        for report in self.reports:
            shown = shown | ((F.col("report") == report.name) & (F.col("rank") <= report.k))
        same = (F.col("report") == F.col("old_report")) & F.col("key").eqNullSafe(F.col("old_key"))
        entries = self.store.read(ranks, RANKS).filter(shown).join(before, same, "left").select(
            F.lit(delivered_on).alias("delivered_on"), "report", "rank", "key", "measure", "previous_rank"
        )
        # A report has a few rows, so one file holds them.
        written = self.store.write(entries.coalesce(1))
        parts = {"ranks": ranks, "entries": [*state.parts.get("entries", ()), *written]}
        self.store.commit(state, parts, [*state.applied, date])
        self.store.remove_unused()
        return True

    def read(self) -> DataFrame:
        """The rows of all reports on all files."""
        return self.store.read(self.store.state().parts.get("entries", ()), ENTRIES)


def report_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    """The four reports on every dated player file, with each entry's rank in the file before."""
    deliveries, lookup = read_table(spark, folder, "player_deliveries"), base.country_continents(spark, folder)
    history = ReportHistory(spark, run_folder(spark, "report-trends"))
    for date in file_dates(deliveries):
        history.load(deliveries.filter(F.col("delivered_on") == F.lit(date)), lookup, date)
    return history.read()


# --- SQL of the result (DuckDB) -------------------------------------------------


def _sql_groups(report: str, key: str, measure: str, k: int) -> str:
    return f"""SELECT delivered_on, '{report}' AS report, {k} AS k, {key} AS key, CAST({measure} AS DOUBLE) AS measure
  FROM cleaned GROUP BY delivered_on, {key}"""


REPORT_TREND_JOB_SQL = f"""
WITH lines AS (
  SELECT DISTINCT * FROM player_deliveries
  QUALIFY rank() OVER (PARTITION BY player_id, delivered_on ORDER BY line_id DESC) = 1
), countries AS (
  SELECT {sql_no_apostrophes('continent')} AS continent, country
  FROM (SELECT DISTINCT continent, country FROM country_continents)
), cleaned AS (
  SELECT delivered_on, {sql_text('nationality')} AS land, {sql_text('club')} AS team,
    {sql_combined(sql_no_whitespace('continent'))} AS area, {sql_amount('value')} AS amount,
    {sql_whole_number('score')} AS rating
  FROM lines LEFT JOIN countries ON nationality = country
  WHERE name IS NOT NULL AND nationality IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY delivered_on, report ORDER BY measure DESC NULLS LAST, key NULLS LAST) AS rank
  FROM (
  {_sql_groups('top_countries', 'land', 'sum(amount)', 3)}
  UNION ALL {_sql_groups('club_with_top_player', 'team', 'max(amount)', 1)}
  UNION ALL {_sql_groups('top_clubs', 'team', 'sum(amount)', 5)}
  UNION ALL {_sql_groups('best_continent', 'area', 'avg(rating)', 1)})
), files AS (
  SELECT delivered_on, lag(delivered_on) OVER (ORDER BY delivered_on) AS before
  FROM (SELECT DISTINCT delivered_on FROM player_deliveries)
)
SELECT r.delivered_on, r.report, r.rank, r.key, r.measure, p.rank AS previous_rank
FROM ranked r JOIN files f ON f.delivered_on = r.delivered_on
LEFT JOIN ranked p ON p.delivered_on = f.before AND p.report = r.report AND p.key IS NOT DISTINCT FROM r.key
WHERE r.rank <= r.k
"""
