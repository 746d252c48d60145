"""Finding the player or country that is meant when texts do not agree exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterkit.functions.codes import strip_apostrophes
from rosterkit.functions.text import column
from rosterkit.operators.cleanse import TEXT_COLUMNS
from rosterkit.operators.joins import by_possible_partner, fits_broadcast, keys_equal, maybe_broadcast, prefixed

# What a player keeps from one update to the next, and what changes.
DETAILS = ("age", "score", "value")
VALUES = (*TEXT_COLUMNS, *DETAILS)

SAME, CHANGED, AMBIGUOUS, NEW = "same", "changed", "ambiguous", "new"


def known_players(players: DataFrame, updates: DataFrame | None = None) -> DataFrame:
    """The distinct players of cleaned player rows, known by their six values.

    With ``updates``, only players whose name, nationality and club some
    update has are needed. The others are dropped before any row is shuffled,
    all of them if the updates are few, else nearly all.
    """
    rows = players.select(*VALUES)
    if updates is not None and not fits_broadcast(updates):
        rows, _ = by_possible_partner(rows, updates, TEXT_COLUMNS)
    elif updates is not None:
        tag = "__named_"
        named = prefixed(updates.select(*TEXT_COLUMNS).distinct(), tag)
        same_names = keys_equal(TEXT_COLUMNS, [tag + c for c in TEXT_COLUMNS], null_safe=True)
        rows = rows.join(F.broadcast(named), same_names, "left_semi")
    return rows.distinct()


def match_players(updates: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``match`` and ``old`` to updates: which known player each one means.

    Both tables are cleaned, and ``known`` holds each player once. ``match`` is
    ``same`` when all six values agree (null with null). Otherwise the players
    of the update's name, nationality and club are counted, if all three are
    filled in: one is ``changed``, several are ``ambiguous``, none is ``new``.
    ``old`` holds the known player's age, score and value for ``changed``.

    The players of one name are only counted, by sums that tasks combine, and
    one of them is kept. However many share a name, they never meet.
    """
    tag = "__known_"
    exact = prefixed(known, tag).withColumn("__same", F.lit(True))
    all_equal = keys_equal(VALUES, [tag + c for c in VALUES], null_safe=True)
    filled = [F.col(c) != "" for c in TEXT_COLUMNS]
    namesakes = prefixed(
        known.filter(filled[0] & filled[1] & filled[2])
        .groupBy(*TEXT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("players"), F.min(F.struct(*DETAILS)).alias("one")),
        tag,
    )
    same_names = keys_equal(TEXT_COLUMNS, [tag + c for c in TEXT_COLUMNS], null_safe=False)
    players = F.col(f"{tag}players")
    match = (
        F.when(F.col("__same"), SAME).when(players == 1, CHANGED).when(players > 1, AMBIGUOUS).otherwise(NEW)
    )
    own = [column(c) for c in updates.columns]
    return (
        updates.join(exact, all_equal, "left")
        .select(*own, "__same")
        .join(namesakes, same_names, "left")
        .select(*own, match.alias("match"), F.when(match == CHANGED, F.col(f"{tag}one")).alias("old"))
    )


def normal_form(c: str | Column) -> Column:
    """Lower case, with one space for each run of white space and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(column(c)), r"\p{IsWhite_Space}+", " "))


def words(c: str | Column) -> Column:
    """The distinct words of a text: unbroken runs of letters and digits."""
    return F.array_distinct(F.regexp_extract_all(column(c), F.lit(r"([\p{L}\p{Nd}]+)")))


def resolve_names(names: DataFrame, name: str, lookup: DataFrame, key: str, code: str) -> DataFrame:
    """Add ``key`` and ``code`` of the lookup row that each text of ``name`` means.

    Texts are compared in their normal form, which is also how ``key`` is
    given. A name means the key of its own normal form or else the only key
    that has all of its words. ``code`` is null when the key's rows disagree
    on it; both are null when no key or several fit, or the name has no word.

    Keys are found through an index from words to keys. Each name looks up only
    its rarest word, so common words such as "of" bring no candidates, and the
    candidates are then tested for the other words.
    """
    codes = strip_apostrophes(code)
    keys = (
        lookup.groupBy(normal_form(key).alias("__key"))
        .agg(F.when(F.min(codes) == F.max(codes), F.min(codes)).alias("__code"))
        .withColumn("__words", words("__key"))
    )
    index = keys.select("*", F.explode("__words").alias("__word"))
    frequency = index.groupBy("__word").agg(F.count(F.lit(1)).alias("__keys"))
    forms = names.select(normal_form(name).alias("__form")).distinct()
    asked = forms.select("__form", words("__form").alias("__asked")).filter(F.size("__asked") > 0)
    # A word that no key has counts 0: it is the rarest, and finds nothing.
    rarest = (
        asked.select("*", F.explode("__asked").alias("__word"))
        .join(maybe_broadcast(frequency), "__word", "left")
        .groupBy("__form")
        .agg(
            F.min(F.struct(F.coalesce("__keys", F.lit(0)), "__word"))["__word"].alias("__word"),
            F.first("__asked").alias("__asked"),
        )
    )
    fits = rarest.join(maybe_broadcast(index), "__word").filter(
        F.size(F.array_except("__asked", "__words")) == 0
    )
    # An equal form has all the words too, and wins over longer keys.
    equal = F.col("__form") == F.col("__key")
    found = (
        fits.groupBy("__form")
        .agg(
            F.count(F.lit(1)).alias("__fits"),
            F.max(F.struct(equal.alias("equal"), "__key", "__code")).alias("__best"),
        )
        .filter(F.col("__best.equal") | (F.col("__fits") == 1))
    )
    return names.join(found, normal_form(name) == F.col("__form"), "left").select(
        *[column(c) for c in names.columns],
        F.col("__best.__key").alias(key),
        F.col("__best.__code").alias(code),
    )
