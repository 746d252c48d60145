"""Inputs shared by the queries, and the SQL fragments that state them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from rosterkit.functions.amounts import parse_amount
from rosterkit.functions.codes import strip_apostrophes
from rosterkit.operators.cleanse import PLAYER_COLUMNS, PLAYER_KEYS, clean_table
from rosterkit.operators.lookup import enrich_players
from rosterkit.sources.tables import (
    COUNTRY_CONTINENTS,
    PLAYER_ROWS,
    SALARY_UPDATES,
    read_spread,
    read_table,
)


def player_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The raw player rows."""
    return read_spread(spark, folder, PLAYER_ROWS).select(*PLAYER_COLUMNS)


def country_continents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, COUNTRY_CONTINENTS).select("continent", "country")


def salary_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The salary update feed."""
    return read_spread(spark, folder, SALARY_UPDATES)


def enriched_players(spark: SparkSession, folder: str) -> DataFrame:
    """Player rows with the continent of the deduplicated lookup, apostrophes deleted."""
    return enrich_players(player_rows(spark, folder), country_continents(spark, folder))


def cleaned_players(
    spark: SparkSession, folder: str, amount_reader: Callable[[Column], Column] = parse_amount
) -> DataFrame:
    """The cleaned, enriched player table that the reports read."""
    return clean_table(enriched_players(spark, folder), amount_reader=amount_reader)


def keyed_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Salary updates with the continent's apostrophes deleted, all columns kept."""
    updates = salary_updates(spark, folder)
    return updates.withColumn("continent", strip_apostrophes("continent"))


def update_values(spark: SparkSession, folder: str) -> DataFrame:
    """The seven player keys and the salary of every update row."""
    return keyed_updates(spark, folder).select(*PLAYER_KEYS, "salary")


# --- SQL fragments (DuckDB) -------------------------------------------------

# RE2 class of the six ASCII whitespace characters.
SQL_WHITESPACE = r"[ \t\n\r\f\v]"


def sql_no_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '{SQL_WHITESPACE}', '', 'g')"


def sql_text(expr: str) -> str:
    """Trim spaces, lower-case and delete all ASCII whitespace."""
    return sql_no_whitespace(f"lower(trim({expr}, ' '))")


def sql_no_apostrophes(expr: str) -> str:
    return f"replace({expr}, '''', '')"


def _sql_scaled(text: str, shape: str, number: str) -> str:
    exponent = f"CASE WHEN {text} LIKE '%M' THEN 'E6' WHEN {text} LIKE '%K' THEN 'E3' ELSE '' END"
    return (
        f"CASE WHEN regexp_full_match({text}, '{shape}') "
        f"THEN TRY_CAST(regexp_extract({text}, '{number}', 1) || {exponent} AS DECIMAL(20,2)) END"
    )


def sql_amount(expr: str) -> str:
    text = f"regexp_replace({expr}, '[^a-zA-Z0-9.-]', '', 'g')"
    return _sql_scaled(text, "-?[0-9]+([.][0-9]+)?[MK]?", "^(-?[0-9]+(?:[.][0-9]+)?)")


def sql_legacy_amount(expr: str) -> str:
    text = f"regexp_replace({expr}, '[^a-zA-Z0-9]', '', 'g')"
    return _sql_scaled(text, "[0-9]+[MK]?", "^([0-9]+)")


def sql_whole_number(expr: str) -> str:
    text = sql_no_whitespace(expr)
    return f"CASE WHEN regexp_full_match({text}, '[0-9]+') THEN TRY_CAST({text} AS INTEGER) END"


def sql_combined(expr: str) -> str:
    return f"CASE WHEN {expr} IN ('SA', 'NA') THEN 'America' ELSE {expr} END"


SQL_KEYS = ", ".join(PLAYER_KEYS)

# Player rows with the continent of the deduplicated lookup.
ENRICHED_PLAYERS_SQL = f"""
SELECT p.name, p.age, p.nationality, p.score, p.club, p.value, p.salary, l.continent
FROM player_rows p
LEFT JOIN (
  SELECT {sql_no_apostrophes('continent')} AS continent, country
  FROM (SELECT DISTINCT continent, country FROM country_continents)
) l ON p.nationality = l.country
"""


def sql_cleaned(source: str, amount: Callable[[str], str] = sql_amount, continent: bool = True) -> str:
    """SELECT that cleans the player rows of ``source`` (a table or subquery)."""
    cont = f",\n  {sql_no_whitespace(sql_no_apostrophes('continent'))} AS continent" if continent else ""
    return f"""
SELECT {sql_text('name')} AS name, {sql_whole_number('age')} AS age,
  {sql_text('nationality')} AS nationality, {sql_whole_number('score')} AS score,
  {sql_text('club')} AS club, {amount('value')} AS value, {amount('salary')} AS salary{cont}
FROM {source}
WHERE name IS NOT NULL AND nationality IS NOT NULL
"""


def sql_cleaned_player(*columns: str) -> str:
    """Select list of player columns (all by default) cleaned so that spellings agree."""
    readers = {"age": sql_whole_number, "score": sql_whole_number, "value": sql_amount, "salary": sql_amount}
    return ", ".join(
        f"{readers[c](c) if c in readers else sql_text(f'replace({c}, chr(160), chr(32))')} AS {c}"
        for c in columns or PLAYER_COLUMNS
    )


# The cleaned, enriched player table.
CLEANED_PLAYERS_SQL = sql_cleaned(f"({ENRICHED_PLAYERS_SQL}) enriched")

# Salary updates keyed by the seven player columns, continent without apostrophes.
KEYED_UPDATES_SQL = f"""
SELECT update_id, name, age, nationality, score, club, value,
  {sql_no_apostrophes('continent')} AS continent, salary, updated_at, received_at
FROM salary_updates
"""


def sql_keys_match(left: str, right: str, null_safe: bool) -> str:
    op = "IS NOT DISTINCT FROM" if null_safe else "="
    return " AND ".join(f"{left}.{k} {op} {right}.{k}" for k in PLAYER_KEYS)
