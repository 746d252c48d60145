"""Which known player an update means, and which country a nationality means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.operators.cleanse import comparable_players
from rosterkit.operators.lookup import unmatched_values
from rosterkit.operators.matching import VALUES, known_players, match_players, resolve_names
from rosterkit.operators.updates import dedupe_updates
from rosterkit.plans import base
from rosterkit.plans.base import sql_cleaned_player, sql_no_apostrophes


def changed_player_matching(spark: SparkSession, folder: str) -> DataFrame:
    """The known player behind each salary update, though age, rating or value changed."""
    updates = base.salary_updates(spark, folder)
    updates = comparable_players(dedupe_updates(updates.select("update_id", *VALUES, "salary")))
    known = known_players(comparable_players(base.player_rows(spark, folder)), updates)
    return match_players(updates, known).select(
        "update_id", "match", *[F.col(f"old.{c}").alias(f"old_{c}") for c in ("age", "score", "value")]
    )


def nationality_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """The country and continent meant by each nationality that the lookup lacks."""
    lookup = base.country_continents(spark, folder)
    missing = unmatched_values(base.player_rows(spark, folder), lookup, "nationality", "country")
    named = missing.filter(F.col("nationality").isNotNull())
    return resolve_names(named, "nationality", lookup, "country", "continent").select(
        "nationality", "country", "continent", "players"
    )


# --- SQL of the results (DuckDB) -------------------------------------------------

_VALUES = ", ".join(VALUES)

# Updates, each id once, with the known player that agrees in all six values, if any.
MATCHED_UPDATES_SQL = f"""
WITH known AS (SELECT DISTINCT {sql_cleaned_player(*VALUES)} FROM player_rows),
updates AS (SELECT DISTINCT update_id, {sql_cleaned_player(*VALUES)} FROM salary_updates),
namesakes AS (
  SELECT name, nationality, club, count(*) AS players,
    any_value(struct_pack(age, score, value)) AS one
  FROM known WHERE name <> '' AND nationality <> '' AND club <> '' GROUP BY ALL
)
SELECT u.*, one, CASE
  WHEN EXISTS (SELECT 1 FROM known k WHERE {' AND '.join(f'k.{c} IS NOT DISTINCT FROM u.{c}' for c in VALUES)})
    THEN 'same'
  WHEN players = 1 THEN 'changed' WHEN players > 1 THEN 'ambiguous' ELSE 'new' END AS match
FROM updates u LEFT JOIN namesakes n ON n.name = u.name AND n.nationality = u.nationality AND n.club = u.club
"""

CHANGED_PLAYER_MATCHING_SQL = f"""
SELECT update_id, match, CASE WHEN match = 'changed' THEN one.age END AS old_age,
  CASE WHEN match = 'changed' THEN one.score END AS old_score,
  CASE WHEN match = 'changed' THEN one.value END AS old_value
FROM ({MATCHED_UPDATES_SQL})
"""


def _sql_normal_form(expr: str) -> str:
    spaces = r"[\s\x0b\x1c-\x1f\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
    return f"trim(regexp_replace(lower({expr}), '{spaces}', ' ', 'g'))"


def _sql_words(expr: str) -> str:
    return rf"list_distinct(regexp_extract_all({expr}, '[\p{{L}}\p{{Nd}}]+'))"


NATIONALITY_RESOLUTION_SQL = f"""
WITH missing AS (
  SELECT nationality, {_sql_normal_form('nationality')} AS form, count(*) AS players
  FROM player_rows
  WHERE nationality IS NOT NULL AND nationality NOT IN (SELECT country FROM country_continents)
  GROUP BY ALL
), keys AS (
  SELECT {_sql_normal_form('country')} AS country,
    CASE WHEN count(DISTINCT {sql_no_apostrophes('continent')}) = 1
      THEN min({sql_no_apostrophes('continent')}) END AS continent
  FROM country_continents GROUP BY 1
), fits AS (
  SELECT form, country, continent, form = country AS equal, count(*) OVER (PARTITION BY form) AS fits
  FROM (SELECT DISTINCT form FROM missing) JOIN keys
    ON len({_sql_words('form')}) > 0 AND list_has_all({_sql_words('country')}, {_sql_words('form')})
)
SELECT nationality, country, continent, players
FROM missing LEFT JOIN (SELECT * FROM fits WHERE equal OR (
  fits = 1)) USING (form)
"""
