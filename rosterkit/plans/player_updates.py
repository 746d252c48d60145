"""The stored player table brought up to date by salary updates, and what clubs pay.

An update may name a player whose age, rating or value has changed since the
player file. It then updates that player instead of adding another one.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.operators.cleanse import TEXT_COLUMNS, comparable_players
from rosterkit.operators.joins import by_possible_partner
from rosterkit.operators.matching import AMBIGUOUS, CHANGED, DETAILS, VALUES, known_players, match_players
from rosterkit.operators.updates import dedupe_updates, value_periods
from rosterkit.plans import base
from rosterkit.plans.base import sql_amount, sql_cleaned_player
from rosterkit.plans.matching import MATCHED_UPDATES_SQL
from rosterkit.sources.parts import PartStore
from rosterkit.sources.tables import run_folder, staging_folder

# What updates change, each value by itself.
CHANGING = (*DETAILS, "salary")
TYPES = {c: "int" for c in ("age", "score")} | {c: "decimal(20,2)" for c in ("value", "salary")}
VALUE_TYPES = [f"{c} {TYPES.get(c, 'string')}" for c in VALUES]
PLAYER_STATE = ", ".join(
    [
        *VALUE_TYPES, "known boolean", "own_salary decimal(20,2)",
        *[f"last_{c} struct<updated_at: timestamp, update_id: bigint, {c}: {TYPES[c]}>" for c in CHANGING],
    ]
)
REVIEW = ", ".join(["update_id long", *VALUE_TYPES, "salary decimal(20,2)", "updated_at timestamp"])


def known_salaries(players: DataFrame) -> DataFrame:
    """The distinct players of cleaned rows, each with its largest salary."""
    return players.groupBy(*VALUES).agg(F.max("salary").alias("own_salary"))


def owned_updates(updates: DataFrame, known: DataFrame) -> DataFrame:
    """Each update with the player it belongs to, as the six columns of ``player``.

    ``known`` says whether that is one of the ``known`` players; the player is
    null where several fit.
    """
    matched = match_players(updates, known)
    changed = F.col("match") == CHANGED
    owner = [F.col(c) for c in TEXT_COLUMNS]
    owner += [F.when(changed, F.col(f"old.{c}")).otherwise(F.col(c)).alias(c) for c in DETAILS]
    return matched.select(
        *updates.columns,
        F.when(F.col("match") != AMBIGUOUS, F.struct(*owner)).alias("player"),
        (F.col("match") != "new").alias("known"),
    )


def cleaned_updates(updates: DataFrame) -> DataFrame:
    """Each update once, cleaned so that it can be matched to players."""
    return comparable_players(dedupe_updates(updates.select("update_id", *VALUES, "salary", "updated_at")))


class PlayerTable:
    """Players as their file gave them, with the latest value of each update.

    The values of the file stay what players are known by, and the latest
    update of each value is kept with its time. So updates may come in any
    order, in any batches and more than once, with the same result.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.store = spark, PartStore(spark, root)

    def create(self, players: DataFrame) -> None:
        """Store the players of raw player rows as a new table."""
        known = known_salaries(comparable_players(players)).withColumn("known", F.lit(True))
        self._commit(known.select("*", *[F.lit(None).alias(f"last_{c}") for c in CHANGING]), None)

    def apply(self, updates: DataFrame) -> None:
        """Update known players, add new ones, and put updates aside that several players fit."""
        state = self._players()
        rows = cleaned_updates(updates)
        owned = owned_updates(rows, known_players(state.filter("known"), rows))
        with staging_folder(self.spark) as folder:
            # Matched once, though read several times.
            owned.write.parquet(folder)
            self._update(state, self.spark.read.schema(owned.schema).parquet(folder), rows.columns)

    def _update(self, state: DataFrame, owned: DataFrame, columns: list[str]) -> None:
        stamps = [
            F.when(F.col(c).isNotNull(), F.struct("updated_at", "update_id", c)).alias(f"last_{c}") for c in CHANGING
        ]
        news = owned.filter(F.col("player").isNotNull()).select(
            *[F.col(f"player.{c}") for c in VALUES], "known", F.lit(None).alias("own_salary"), *stamps
        )
        latest = [F.max(c).alias(c) for c in ("own_salary", *[f"last_{c}" for c in CHANGING])]
        unclear = owned.filter(F.col("player").isNull()).select(*columns)
        # Players that no update names stay as they are, and are not shuffled.
        touched, others = by_possible_partner(state, news, [*VALUES, "known"])
        changed = touched.unionByName(news).groupBy(*VALUES, "known").agg(*latest)
        self._commit(changed.unionByName(others), unclear)

    def _commit(self, players: DataFrame, unclear: DataFrame | None) -> None:
        before = self.store.state()
        parts = {"players": self.store.write(players.select(*[F.col(c).cast(t) for c, t in self._types()]))}
        if unclear is not None:
            parts["review"] = self.store.write(self.review().unionByName(unclear).dropDuplicates(["update_id"]))
        self.store.commit(before, parts, [])
        self.store.remove_unused()

    def _types(self) -> list[tuple[str, str]]:
        return self.store.read([], PLAYER_STATE).dtypes

    def _players(self) -> DataFrame:
        return self.store.read(self.store.state().parts.get("players", ()), PLAYER_STATE)

    def read(self) -> DataFrame:
        """One row per player, each value as its latest update gives it."""
        own = {c: F.col(c) for c in DETAILS} | {"salary": F.col("own_salary")}
        now = [F.coalesce(F.col(f"last_{c}")[c], own[c]).alias(c) for c in CHANGING]
        return self._players().select(*TEXT_COLUMNS, *now).select(
            "name", "age", "nationality", "score", "club", "value", "salary"
        )

    def review(self) -> DataFrame:
        """Updates that changed nothing, since several known players fit them."""
        return self.store.read(self.store.state().parts.get("review", ()), REVIEW)


def player_update_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the players, apply all salary updates and return the updated table."""
    table = PlayerTable(spark, run_folder(spark, "player-table"))
    table.create(base.player_rows(spark, folder))
    table.apply(base.salary_updates(spark, folder))
    return table.read()


WEEK_MICROS = 7 * 86_400_000_000
FIRST_MONTH, LAST_MONTH = datetime.date(2026, 6, 1), datetime.date(2026, 8, 1)


def month_starts(first: datetime.date, last: datetime.date) -> list[datetime.date]:
    """The first days of the months from ``first`` to ``last``, and of the one after."""
    numbers = range(first.year * 12 + first.month - 1, last.year * 12 + last.month + 1)
    return [datetime.date(n // 12, n % 12 + 1, 1) for n in numbers]


def wage_costs(players: DataFrame, updates: DataFrame, months: list[datetime.date]) -> DataFrame:
    """What each club pays in each month, from weekly wages and when they changed.

    ``players`` has the six columns of a player and ``own_salary``, the wage
    before any change; ``updates`` has ``player``, ``salary`` and its time.
    Every period of a wage adds its share to each month, so players of one
    club never meet before the sums.
    """
    known = players.select(F.struct(*VALUES).alias("player"), F.col("own_salary").alias("wage"))
    changes = updates.filter(F.col("player").isNotNull())
    periods = value_periods(changes, ["player"]).select(
        "player", F.col("salary").alias("wage"), "valid_from", "valid_to"
    )
    first = changes.groupBy("player").agg(F.min(F.when(F.col("salary").isNotNull(), F.col("updated_at"))).alias("valid_to"))
    # New players have no wage before their first update.
    before = known.join(first, "player", "full").select(
        "player", F.coalesce("wage", F.lit(0).cast("decimal(20,2)")).alias("wage"), F.lit(None).cast("timestamp").alias("valid_from"), "valid_to"
    )

    def micros(day: datetime.date) -> int:
        return (day - datetime.date(1970, 1, 1)).days * 86_400_000_000

    spans = F.array(
        *[
            F.struct(F.lit(a).alias("month"), F.lit(micros(a)).alias("begin"), F.lit(micros(b)).alias("end"))
            for a, b in zip(months, months[1:], strict=False)
        ]
    )
    start = F.greatest("begin", F.unix_micros("valid_from"))
    time = F.greatest(F.least("end", F.unix_micros("valid_to")) - start, F.lit(0)).cast("decimal(16,0)")
    return (
        before.unionByName(periods)
        .select("player.club", "wage", "valid_from", "valid_to", F.inline(spans))
        .groupBy("month", "club")
        # Summed as whole cents and microseconds, so that the order of rows doesn't matter.
        .agg((F.sum(F.col("wage") * time).cast("double") / F.lit(float(WEEK_MICROS))).alias("wages"))
    )


def club_wage_costs(
    spark: SparkSession, folder: str, first: datetime.date = FIRST_MONTH, last: datetime.date = LAST_MONTH
) -> DataFrame:
    """What each club spends on wages in each month from ``first`` to ``last`` (UTC)."""
    players = known_salaries(comparable_players(base.player_rows(spark, folder)))
    updates = cleaned_updates(base.salary_updates(spark, folder))
    known = known_players(comparable_players(base.player_rows(spark, folder)), updates)
    return wage_costs(players, owned_updates(updates, known), month_starts(first, last))


# --- SQL of the results (DuckDB) -------------------------------------------------

_VALUES = ", ".join(VALUES)

# The player's six values, and the updates that belong to it.
_OWNED_SQL = f"""
known AS (
  SELECT {_VALUES}, max(salary) AS own_salary FROM (SELECT {sql_cleaned_player()} FROM player_rows) GROUP BY {_VALUES}
), owned AS (
  SELECT m.name, m.nationality, m.club, {', '.join(f"CASE WHEN match = 'changed' THEN one.{c} ELSE m.{c} END AS {c}" for c in DETAILS)},
    {', '.join(f'm.{c} AS new_{c}' for c in DETAILS)}, s.salary AS new_salary, updated_at, update_id
  FROM ({MATCHED_UPDATES_SQL}) m
  JOIN (SELECT DISTINCT update_id, updated_at, {sql_amount('salary')} AS salary FROM salary_updates) s USING (update_id)
  WHERE match <> 'ambiguous'
), players AS (
  SELECT {_VALUES}, max(own_salary) AS own_salary
  FROM (SELECT * FROM known UNION ALL SELECT DISTINCT {_VALUES}, NULL FROM owned) GROUP BY {_VALUES}
)
"""
_SAME_PLAYER = " AND ".join(f"p.{c} IS NOT DISTINCT FROM o.{c}" for c in VALUES)


def _sql_latest(name: str) -> str:
    own = "own_salary" if name == "salary" else f"p.{name}"
    stamp = "struct_pack(t := updated_at, i := update_id)"
    return f"coalesce(arg_max(new_{name}, {stamp}) FILTER (new_{name} IS NOT NULL), {own}) AS {name}"


PLAYER_UPDATE_JOB_SQL = f"""
WITH {_OWNED_SQL}
SELECT name, age, nationality, score, club, value, salary FROM (
  SELECT p.name AS name, p.nationality AS nationality, p.club AS club, {', '.join(map(_sql_latest, CHANGING))}
  FROM players p LEFT JOIN owned o ON {_SAME_PLAYER}
  GROUP BY {', '.join('p.' + c for c in VALUES)}, own_salary
)
"""

CLUB_WAGE_COSTS_SQL = f"""
WITH {_OWNED_SQL}, changes AS (
  SELECT {_VALUES}, new_salary AS wage, updated_at, update_id FROM owned WHERE new_salary IS NOT NULL
  UNION ALL SELECT {_VALUES}, coalesce(own_salary, 0), TIMESTAMPTZ '1970-01-01 00:00:00+00', -1 FROM players
), periods AS (
  SELECT club, wage, epoch_us(updated_at) AS start,
    epoch_us(lead(updated_at) OVER (PARTITION BY {_VALUES} ORDER BY updated_at, update_id)) AS stop
  FROM changes
), months AS (
  SELECT CAST(m AS DATE) AS month, epoch_us(m) AS first, epoch_us(m + INTERVAL 1 MONTH) AS next
  FROM (SELECT unnest([TIMESTAMP '2026-06-01', TIMESTAMP '2026-07-01', TIMESTAMP '2026-08-01']) AS m)
)
SELECT month, club,
  CAST(sum(wage * CAST(greatest(least(next, coalesce(stop, next)) - greatest(first, start), 0) AS DECIMAL(16,0)))
    AS DOUBLE) / 604800e6 AS wages
FROM periods, months GROUP BY month, club
"""
