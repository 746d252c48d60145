"""How players' values and clubs change between dated player files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterkit.functions.amounts import parse_amount
from rosterkit.functions.text import NO_BREAK_SPACE, lower_trim, remove_whitespace, strip_chars
from rosterkit.plans.base import sql_amount, sql_text
from rosterkit.sources.tables import read_table


def successive_lines(deliveries: DataFrame, *columns: Column) -> DataFrame:
    """Per player and file, ``columns`` there (``new``) and in the player's file before (``old``).

    Of several lines of a player in one file the last one counts. The first
    file of each player is left out, and files without the player are passed
    over. A player has at most one row per file once the lines are combined.
    """
    lines = deliveries.groupBy("player_id", "delivered_on").agg(
        F.max_by(F.struct(*columns), "line_id").alias("new")
    )
    files = Window.partitionBy("player_id").orderBy("delivered_on")
    return lines.select(
        "player_id",
        F.lag("delivered_on").over(files).alias("from_date"),
        F.col("delivered_on").alias("to_date"),
        F.lag("new").over(files).alias("old"),
        "new",
    ).filter(F.col("from_date").isNotNull())


def transfer_value_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The change in each player's market value from one file to the next."""
    deliveries = read_table(spark, folder, "player_deliveries")
    old, new = F.col("old.value"), F.col("new.value")
    return successive_lines(deliveries, parse_amount("value").alias("value")).select(
        "player_id", "from_date", "to_date", old.alias("old_value"), new.alias("new_value"),
        (new - old).alias("change"),
    )


def club_transfer_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Players and market value that each club won and lost between files.

    A move counts for both clubs, with the player's value after it; players
    without a club count under null.
    """
    deliveries = read_table(spark, folder, "player_deliveries")
    club = remove_whitespace(lower_trim(strip_chars("club", NO_BREAK_SPACE)))
    moves = successive_lines(deliveries, club.alias("club"), parse_amount("value").alias("value")).filter(
        ~F.col("old.club").eqNullSafe(F.col("new.club"))
    )
    sides = F.array(
        F.struct(F.col("new.club").alias("club"), F.lit(True).alias("arrives")),
        F.struct(F.col("old.club").alias("club"), F.lit(False).alias("arrives")),
    )
    value = F.coalesce(F.col("value"), F.lit(0))

    def total(side: Column) -> Column:
        return F.sum(F.when(side, value).otherwise(0)).cast("double")

    arrives = F.col("arrives")
    return (
        moves.select(F.col("new.value").alias("value"), F.inline(sides))
        .groupBy("club")
        .agg(
            F.count_if(arrives).alias("arrivals"),
            F.count_if(~arrives).alias("departures"),
            total(arrives).alias("value_in"),
            total(~arrives).alias("value_out"),
        )
    )


# --- SQL of the results (DuckDB) -------------------------------------------------

_LAST_LINES_SQL = """
SELECT DISTINCT * FROM player_deliveries
QUALIFY rank() OVER (PARTITION BY player_id, delivered_on ORDER BY line_id DESC) = 1
"""

TRANSFER_VALUE_CHANGES_SQL = f"""
SELECT player_id, from_date, to_date, old_value, new_value, new_value - old_value AS change
FROM (
  SELECT player_id, lag(delivered_on) OVER w AS from_date, delivered_on AS to_date,
    lag({sql_amount('value')}) OVER w AS old_value, {sql_amount('value')} AS new_value
  FROM ({_LAST_LINES_SQL})
  WINDOW w AS (PARTITION BY player_id ORDER BY delivered_on)
)
WHERE from_date IS NOT NULL
"""

CLUB_TRANSFER_BALANCE_SQL = f"""
WITH lines AS (
  SELECT player_id, delivered_on, {sql_text("replace(club, chr(160), '')")} AS club,
    {sql_amount('value')} AS value
  FROM ({_LAST_LINES_SQL})
), moves AS (
  SELECT * FROM (
    SELECT club, value, lag(club) OVER w AS old_club, lag(delivered_on) OVER w AS before
    FROM lines WINDOW w AS (PARTITION BY player_id ORDER BY delivered_on)
  ) WHERE before IS NOT NULL AND club IS DISTINCT FROM old_club
)
SELECT club, CAST(sum(arrival) AS BIGINT) AS arrivals, CAST(sum(1 - arrival) AS BIGINT) AS departures,
  CAST(coalesce(sum(value) FILTER (arrival = 1), 0) AS DOUBLE) AS value_in,
  CAST(coalesce(sum(value) FILTER (arrival = 0), 0) AS DOUBLE) AS value_out
FROM (
  SELECT club, value, 1 AS arrival FROM moves
  UNION ALL SELECT old_club, value, 0 FROM moves
)
GROUP BY club
"""
