"""Cleansing queries over the raw player rows and the country lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterkit.functions.codes import AMERICA, AMERICAS
from rosterkit.operators import cleanse
from rosterkit.plans import base
from rosterkit.plans.base import (
    CLEANED_PLAYERS_SQL,
    sql_amount,
    sql_combined,
    sql_legacy_amount,
    sql_no_apostrophes,
    sql_no_whitespace,
)


def normalize_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Player rows with value and salary read as euro amounts, ``decimal(20,2)``."""
    return cleanse.normalize_amounts(base.player_rows(spark, folder))


NORMALIZE_AMOUNTS_SQL = f"""
SELECT name, age, nationality, score, club,
  {sql_amount('value')} AS value, {sql_amount('salary')} AS salary
FROM player_rows
"""


def legacy_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Player rows with amounts read the legacy way, so ``€95.5M`` is 955 million."""
    return cleanse.legacy_amounts(base.player_rows(spark, folder))


LEGACY_AMOUNTS_SQL = f"""
SELECT name, age, nationality, score, club,
  {sql_legacy_amount('value')} AS value, {sql_legacy_amount('salary')} AS salary
FROM player_rows
"""


def strip_non_alnum(spark: SparkSession, folder: str) -> DataFrame:
    """Player rows with value and salary reduced to ASCII letters and digits."""
    return cleanse.strip_non_alnum(base.player_rows(spark, folder))


STRIP_NON_ALNUM_SQL = """
SELECT name, age, nationality, score, club,
  regexp_replace(value, '[^a-zA-Z0-9]', '', 'g') AS value,
  regexp_replace(salary, '[^a-zA-Z0-9]', '', 'g') AS salary
FROM player_rows
"""


def strip_chars(spark: SparkSession, folder: str) -> DataFrame:
    """The country lookup with the apostrophes of its continent codes deleted."""
    return cleanse.strip_chars(base.country_continents(spark, folder), ["continent"], "'")


STRIP_CHARS_SQL = f"""
SELECT {sql_no_apostrophes('continent')} AS continent, country FROM country_continents
"""


def lower_trim(spark: SparkSession, folder: str) -> DataFrame:
    """Player rows with name, nationality and club trimmed and lower-cased."""
    return cleanse.lower_trim(base.player_rows(spark, folder))


LOWER_TRIM_SQL = """
SELECT lower(trim(name, ' ')) AS name, age, lower(trim(nationality, ' ')) AS nationality,
  score, lower(trim(club, ' ')) AS club, value, salary
FROM player_rows
"""


def remove_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Player rows with all ASCII whitespace deleted from every column."""
    return cleanse.remove_whitespace(base.player_rows(spark, folder))


REMOVE_WHITESPACE_SQL = "SELECT " + ", ".join(
    f"{sql_no_whitespace(c)} AS {c}" for c in cleanse.PLAYER_COLUMNS
) + " FROM player_rows"


def require_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Player rows that have both a name and a nationality."""
    return cleanse.require_not_null(base.player_rows(spark, folder))


REQUIRE_NOT_NULL_SQL = """
SELECT * FROM player_rows WHERE name IS NOT NULL AND nationality IS NOT NULL
"""


def clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched player rows, cleaned: text compacted, amounts and counts parsed."""
    return base.cleaned_players(spark, folder)


CLEAN_TABLE_SQL = CLEANED_PLAYERS_SQL


def recode_values(spark: SparkSession, folder: str) -> DataFrame:
    """The lookup's codes without apostrophes, and with SA and NA as America."""
    codes = cleanse.strip_chars(base.country_continents(spark, folder), ["continent"], "'")
    recoded = cleanse.recode_values(codes, "continent", {AMERICA: AMERICAS}, "combined_continent")
    return recoded.select("continent", "combined_continent", "country")


RECODE_VALUES_SQL = f"""
SELECT continent, {sql_combined('continent')} AS combined_continent, country
FROM (SELECT {sql_no_apostrophes('continent')} AS continent, country FROM country_continents)
"""


def player_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw player row once."""
    return cleanse.drop_repeats(base.player_rows(spark, folder))


PLAYER_DEDUP_SQL = "SELECT DISTINCT * FROM player_rows"


def amount_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Raw player rows whose value or salary text is present but unreadable."""
    return cleanse.amount_parse_failures(base.player_rows(spark, folder))


AMOUNT_PARSE_FAILURES_SQL = f"""
SELECT *, 'value' AS field FROM player_rows
WHERE value IS NOT NULL AND ({sql_amount('value')}) IS NULL
UNION ALL
SELECT *, 'salary' AS field FROM player_rows
WHERE salary IS NOT NULL AND ({sql_amount('salary')}) IS NULL
"""
