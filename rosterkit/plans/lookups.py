"""Lookup queries: continents for players, and checks of the lookup itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterkit.operators import lookup as lk
from rosterkit.plans import base
from rosterkit.plans.base import ENRICHED_PLAYERS_SQL, sql_no_apostrophes


def lookup_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every player row with the raw continent code of each matching lookup row."""
    players = base.player_rows(spark, folder)
    return lk.enrich_players(players, base.country_continents(spark, folder), dedupe=False)


LOOKUP_LEFT_JOIN_SQL = """
SELECT p.*, l.continent
FROM player_rows p LEFT JOIN country_continents l ON p.nationality = l.country
"""


def lookup_left_join_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every player row with its continent from the deduplicated lookup."""
    return base.enriched_players(spark, folder)


LOOKUP_LEFT_JOIN_DEDUP_SQL = ENRICHED_PLAYERS_SQL


def unmatched_nationalities(spark: SparkSession, folder: str) -> DataFrame:
    """Raw nationality spellings that match no lookup country, with row counts."""
    players = base.player_rows(spark, folder)
    return lk.unmatched_values(
        players, base.country_continents(spark, folder), "nationality", "country"
    )


UNMATCHED_NATIONALITIES_SQL = """
SELECT nationality, count(*) AS players
FROM player_rows p
WHERE NOT EXISTS (SELECT 1 FROM country_continents l WHERE l.country = p.nationality)
GROUP BY nationality
"""


def duplicate_lookup_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Countries listed in more than one lookup row, with their distinct codes."""
    return lk.repeated_keys(base.country_continents(spark, folder))


DUPLICATE_LOOKUP_COUNTRIES_SQL = f"""
SELECT country, count(*) AS lookup_rows,
  count(DISTINCT {sql_no_apostrophes('continent')}) AS continents
FROM country_continents GROUP BY country HAVING count(*) > 1
"""
