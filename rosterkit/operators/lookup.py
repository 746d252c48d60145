"""Lookup joins: adding a country's continent to each player row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.functions.codes import strip_apostrophes
from rosterkit.functions.text import column
from rosterkit.operators.joins import DEFAULT_BROADCAST_ROWS, maybe_broadcast, prefixed


def dedupe_lookup(lookup: DataFrame, code: str = "continent") -> DataFrame:
    """Drop rows that repeat another row exactly, then delete the apostrophes of ``code``."""
    return lookup.distinct().withColumn(code, strip_apostrophes(code))


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    left_on: str,
    right_on: str,
    *,
    broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Left equi-join of ``facts`` with ``lookup`` on ``left_on = right_on``.

    Matching is exact (case, spaces and accents must agree) and a null key
    matches nothing. A fact row with k matches gives k rows; with none, one row
    whose lookup columns are null. The output is the fact columns followed by
    the lookup columns other than ``right_on``.

    The lookup is broadcast when it holds at most ``broadcast_rows`` rows, so
    the fact table is never shuffled and a hot key costs nothing extra.
    Beyond that the join is a sort-merge join whose skewed fact partitions
    adaptive execution splits.
    """
    tag = "__lookup_"
    extra = [c for c in lookup.columns if c != right_on]
    side = maybe_broadcast(prefixed(lookup, tag), broadcast_rows)
    joined = facts.join(side, column(left_on) == column(tag + right_on), "left")
    return joined.select(
        *[column(c) for c in facts.columns], *[column(tag + c).alias(c) for c in extra]
    )


def enrich_players(
    players: DataFrame,
    lookup: DataFrame,
    *,
    dedupe: bool = True,
    nationality: str = "nationality",
    country: str = "country",
    broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Add each player row's continent from the country lookup.

    With ``dedupe`` the lookup first loses exact repeats and the apostrophes of
    its codes; a country listed under two continents still gives two rows.
    """
    if dedupe:
        lookup = dedupe_lookup(lookup)
    return lookup_join(players, lookup, nationality, country, broadcast_rows=broadcast_rows)


def unmatched_values(
    facts: DataFrame,
    lookup: DataFrame,
    left_on: str,
    right_on: str,
    *,
    count: str = "players",
    broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Distinct ``left_on`` values that match no lookup row, with their row counts.

    Null forms one group of its own, since it matches nothing.
    """
    keys = prefixed(lookup.select(right_on), "__lookup_")
    side = maybe_broadcast(keys, broadcast_rows)
    missing = facts.join(side, column(left_on) == column("__lookup_" + right_on), "left_anti")
    return missing.groupBy(column(left_on)).agg(F.count(F.lit(1)).alias(count))


def repeated_keys(
    lookup: DataFrame,
    key: str = "country",
    code: str = "continent",
    *,
    rows: str = "lookup_rows",
    codes: str = "continents",
) -> DataFrame:
    """Keys that occur in more than one lookup row.

    ``rows`` counts the rows of the key and ``codes`` its distinct codes after
    deleting apostrophes: 1 means repeats, 2 or more a key under several codes.
    """
    return (
        lookup.groupBy(column(key))
        .agg(
            F.count(F.lit(1)).alias(rows),
            F.count_distinct(strip_apostrophes(code)).alias(codes),
        )
        .filter(F.col(rows) > 1)
    )
