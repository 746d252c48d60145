"""A stored history of players, extended by one dated player file after another."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.operators.cleanse import PLAYER_COLUMNS, comparable_players
from rosterkit.plans.base import sql_cleaned_player
from rosterkit.sources.parts import PartStore
from rosterkit.sources.tables import read_table, run_folder

PLAYER = (
    "player_id long, name string, age int, nationality string, score int, club string, "
    "value decimal(20,2), salary decimal(20,2), valid_from date"
)
OPEN, CLOSED = "open", "closed"


def file_dates(deliveries: DataFrame) -> list[datetime.date]:
    """The dates of the player files in ``deliveries``, in order."""
    return [row[0] for row in deliveries.select("delivered_on").distinct().orderBy("delivered_on").collect()]


class PlayerHistory:
    """The periods in which each player's state was the same in every file.

    The periods that still run and those that have ended are kept apart. A new
    file is compared with the running ones only and replaces them; ended
    periods are written once and never touched again. So a load costs as much
    as its file, however long the history has grown.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.store = spark, PartStore(spark, root)

    def load(self, lines: DataFrame, delivered_on: datetime.date) -> bool:
        """Extend the history by the complete player file of one date.

        Of several lines of a player the one with the largest ``line_id``
        counts. Files come in order of their dates; one that was loaded before
        changes nothing, and False is returned.
        """
        state, date = self.store.state(), delivered_on.isoformat()
        if date in state.applied:
            return False
        if state.applied and date < state.applied[-1]:
            raise ValueError(f"the file of {date} comes after that of {state.applied[-1]}")
        player = F.struct(*PLAYER_COLUMNS)
        found = comparable_players(lines).select(
            "player_id", F.struct("line_id", player.alias("player")).alias("new")
        )
        running = self.store.read(state.parts.get(OPEN, ()), PLAYER).select(
            "player_id", F.struct("valid_from", player.alias("player")).alias("old")
        )
        # One shuffle brings each player's lines and running period together.
        players = (
            found.unionByName(running, allowMissingColumns=True)
            .groupBy("player_id")
            .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        )
        old, new, today = F.col("old"), F.col("new"), F.lit(delivered_on)
        goes_on = old["player"].eqNullSafe(new["player"])

        def period(of: Column, start: Column, end: Column) -> Column:
            columns = [of["player"][name].alias(name) for name in PLAYER_COLUMNS]
            return F.struct(*columns, start.alias("valid_from"), end.alias("valid_to"))

        never = F.lit(None).cast("date")
        periods = F.array_compact(
            F.array(
                F.when(new.isNotNull(), period(new, F.when(goes_on, old["valid_from"]).otherwise(today), never)),
                F.when(old.isNotNull() & ~goes_on, period(old, old["valid_from"], today)),
            )
        )
        rows = players.select("player_id", F.inline(periods))
        role = F.when(F.col("valid_to").isNull(), OPEN).otherwise(CLOSED)
        written = self.store.write(rows.withColumn("period", role), by="period")
        parts = {
            OPEN: [part for part in written if part.endswith(f"={OPEN}")],
            CLOSED: [*state.parts.get(CLOSED, ()), *(p for p in written if p.endswith(f"={CLOSED}"))],
        }
        self.store.commit(state, parts, [*state.applied, date])
        self.store.remove_unused()
        return True

    def read(self) -> DataFrame:
        """All periods; ``valid_to`` is null for those that still run."""
        state, schema = self.store.state(), f"{PLAYER}, valid_to date"
        return self.store.read([*state.parts.get(CLOSED, ()), *state.parts.get(OPEN, ())], schema)


def player_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the dated player files one after another; each player's state in every period."""
    deliveries = read_table(spark, folder, "player_deliveries")
    history = PlayerHistory(spark, run_folder(spark, "player-history"))
    for date in file_dates(deliveries):
        history.load(deliveries.filter(F.col("delivered_on") == F.lit(date)), date)
    return history.read()


# --- SQL of the result (DuckDB) -------------------------------------------------

PLAYER_HISTORY_JOB_SQL = f"""
WITH files AS (
  SELECT delivered_on, row_number() OVER (ORDER BY delivered_on) AS file,
    lead(delivered_on) OVER (ORDER BY delivered_on) AS next_file
  FROM (SELECT DISTINCT delivered_on FROM player_deliveries)
), lines AS (
  SELECT DISTINCT player_id, delivered_on, {sql_cleaned_player()}
  FROM player_deliveries
  QUALIFY rank() OVER (PARTITION BY player_id, delivered_on ORDER BY line_id DESC) = 1
), runs AS (
  SELECT l.*, next_file, file - row_number() OVER (
    PARTITION BY player_id, name, age, nationality, score, club, value, salary ORDER BY file) AS run
  FROM lines l JOIN files USING (delivered_on)
)
SELECT player_id, name, age, nationality, score, club, value, salary,
  min(delivered_on) AS valid_from, arg_max(struct_pack(d := next_file), delivered_on).d AS valid_to
FROM runs
GROUP BY player_id, name, age, nationality, score, club, value, salary, run
"""
