"""Following players from one player file to the next when the files carry no number.

A player is found again by levels, from the strictest to the loosest. A level
puts known players and those of the new file into groups by what they should
have in common. Where exactly one of each meets, the two are taken for one
player; both then leave the search, which may leave others alone in their
groups at the next level. Groups are never paired out: each sends one combined
row per task, however many players share a name.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterkit.operators.joins import by_possible_partner

# Columns that describe a player in both tables.
DETAILS = ("name", "nationality", "club", "age", "score", "value", "salary")
# A rating moves by this much at most from one file to the next.
SCORE_STEP = 1
# A value stays within this factor, up or down.
VALUE_FACTOR = 2.0
# Values are compared by bands of this ratio; neighbouring bands may be one player's.
BAND = 1.5

# Columns in common, whether age and score must be known, whether only players near in them
# meet, and whether values must be near. Most players are alone in the groups of the first level,
# so few are left for the second, where a known player stands in several cells.
LEVELS = (
    (("name", "nationality", "club", "salary"), True, False, False),
    (("name", "nationality", "club", "salary"), True, True, False),
    (("name", "nationality", "club"), False, False, False),
    (("name", "nationality", "band"), True, True, True),
    (("name", "nationality"), False, False, True),
)


def _band() -> Column:
    value = F.col("value").cast("double")
    return F.when(value > 0, F.floor(F.log(value) / F.log(F.lit(BAND))))


def _near(old: DataFrame, new: DataFrame, keys: tuple[str, ...]) -> tuple[DataFrame, DataFrame, list[str]]:
    """Add the cells in which near players meet: a known one stands in every cell it may move to."""
    steps = F.array(*(F.col("score") + d for d in range(-SCORE_STEP, SCORE_STEP + 1)))
    old = old.withColumn("cell_age", F.explode(F.array(F.col("age"), F.col("age") + 1)))
    old = old.withColumn("cell_score", F.explode(steps))
    new = new.withColumns({"cell_age": F.col("age"), "cell_score": F.col("score")})
    cells = ["cell_age", "cell_score"]
    if "band" in keys:
        old = old.withColumn("band", F.explode(F.array(*(F.col("band") + d for d in (-1, 0, 1)))))
        cells.append("band")
    return old.dropna(subset=cells), new.dropna(subset=cells), ["cell_age", "cell_score"]


def sole_pairs(
    known: DataFrame, found: DataFrame, keys: tuple[str, ...], complete: bool, near: bool, near_value: bool
) -> DataFrame:
    """``player_no`` and ``first_line`` of players who are alone with each other in a group."""
    if complete:
        known, found = (df.dropna(subset=["age", "score"]) for df in (known, found))
    # Known players whom no new one can meet are dropped before they are put into cells.
    known, _ = by_possible_partner(known, found, [k for k in keys if k != "band"])
    old, new = (df.withColumn("band", _band()) for df in (known, found))
    cells: list[str] = []
    if near:
        old, new, cells = _near(old, new, keys)
    value = F.col("value").cast("double")

    def side(df: DataFrame, of: str, number: str) -> DataFrame:
        return df.select(
            *keys, *cells, F.col(number), F.col("age").alias(f"{of}_age"),
            F.col("score").alias(f"{of}_score"), value.alias(f"{of}_value"),
        )

    sides = side(old, "old", "player_no").unionByName(
        side(new, "new", "first_line"), allowMissingColumns=True
    )
    # A group counts only with one player on either side, whose details are then the least ones.
    details = [f"{of}_{what}" for of in ("old", "new") for what in ("age", "score", "value")]
    alone = (
        sides.groupBy(*keys, *cells)
        .agg(
            F.min("player_no").alias("player_no"), F.max("player_no").alias("other_no"),
            F.min("first_line").alias("first_line"), F.max("first_line").alias("other_line"),
            *(F.min(name).alias(name) for name in details),
        )
        .filter("player_no = other_no AND first_line = other_line")
    )
    agree = [
        (F.col("new_age") - F.col("old_age")).between(0, 1),
        F.abs(F.col("new_score") - F.col("old_score")) <= SCORE_STEP,
    ]
    if near_value:
        low, high = F.least("old_value", "new_value"), F.greatest("old_value", "new_value")
        known_values = F.col("old_value").isNotNull() & F.col("new_value").isNotNull()
        agree.append(~known_values | (low > 0) & (high <= low * VALUE_FACTOR))
    # What is missing contradicts nothing.
    fits = reduce(lambda a, b: a & b, (F.coalesce(a, F.lit(True)) for a in agree))
    # A known player in several cells may meet several; then none of them is certain.
    return (
        alone.filter(fits)
        .groupBy("player_no")
        .agg(F.min("first_line").alias("first_line"), F.max("first_line").alias("other_line"))
        .filter("first_line = other_line")
        .select("player_no", "first_line")
    )


def follow_players(known: DataFrame, found: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Which known player each player of a new file is: ``player_no`` and ``first_line``.

    ``known`` has a unique ``player_no`` and ``found`` a unique ``first_line``,
    both with the cleaned ``DETAILS``; ``known`` gives the age that a player has
    by now if no birthday came since. Players without a partner are left out.
    ``stage`` stores a table and returns it as read back, so that no level
    repeats the work of those before it, and each reads only the players whom
    those before it left.
    """
    levels: list[DataFrame] = []
    for level in LEVELS:
        if levels:
            known = stage(known.join(levels[-1], "player_no", "left_anti"))
            found = stage(found.join(levels[-1], "first_line", "left_anti"))
        levels.append(stage(sole_pairs(known, found, *level)))
    return reduce(DataFrame.unionByName, levels)
