"""The updated player table and the wage costs: batches, order and repeats don't matter."""

import datetime

import pytest
from pyspark.sql import functions as F

from rosterkit.operators import matching
from rosterkit.operators.cleanse import PLAYER_COLUMNS, comparable_players
from rosterkit.plans import base
from rosterkit.plans.player_updates import (
    PLAYER_UPDATE_JOB_SQL,
    PlayerTable,
    club_wage_costs,
    month_starts,
)
from tests.helpers import assert_matches_sql, rows_of

UPDATE = "update_id long, name string, age string, nationality string, score string, club string, value string, salary string, updated_at timestamp"


def test_batches_in_any_order_and_again(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    table = PlayerTable(spark, scratch)
    table.create(base.player_rows(spark, folder))
    updates = base.salary_updates(spark, folder)
    late = F.col("update_id") % 3 == 0
    for batch in (updates.filter(late), updates.filter(~late), updates.filter("update_id % 5 = 0")):
        table.apply(batch)
    assert_matches_sql(table.read(), PLAYER_UPDATE_JOB_SQL, folder)
    assert table.store.unused() == []


def test_changed_ambiguous_and_new_players(spark, scratch):
    def day(n):
        return datetime.datetime(2026, 6, n)

    players = [
        ("A. One", "20", "X", "50", "Club", "€1M", "€1K"), ("a. one", "20", "X", "50", "Club", "€1M", "€2K"),
        ("B. Two", "20", "X", "50", "Club", "€1M", None), ("B. Two", "21", "X", "50", "Club", "€1M", None),
    ]
    updates = [
        (1, "A. One", "21", "X", "n/a", "Club", "€2M", None, day(3)),  # one year older, worth more
        (2, "A. One", "20", "X", "55", "Club", "€1M", "€9K", day(2)),
        (3, "B. Two", "22", "X", "50", "Club", "€1M", "€5K", day(1)),  # either of two players
        (4, "New", "30", "X", "50", None, "€1M", "€7K", day(1)), (5, "New", "30", "X", "50", None, "€1M", None, day(2)),
    ]
    table = PlayerTable(spark, scratch)
    table.create(spark.createDataFrame(players, ", ".join(f"{c} string" for c in PLAYER_COLUMNS)))
    for _ in range(2):
        table.apply(spark.createDataFrame(updates, UPDATE))
        assert rows_of(table.read()) == [
            ("a.one", 21, "x", 55, "club", 2e6, 9e3), ("b.two", 20, "x", 50, "club", 1e6, None),
            ("b.two", 21, "x", 50, "club", 1e6, None), ("new", 30, "x", 50, None, 1e6, 7e3),
        ]
        assert [r["update_id"] for r in table.review().collect()] == [3]


def test_wages_of_a_month(spark, scratch):
    player = ("A", "20", "X", "50", "Club", "€1M")
    rows = spark.createDataFrame([(*player, "€7K"), (*player, "€1K"), ("B", *player[1:], None)], ", ".join(f"{c} string" for c in PLAYER_COLUMNS))
    rows.write.parquet(f"{scratch}/player_rows.parquet")
    # B earns nothing before the middle of July.
    spark.createDataFrame([(1, "B", *player[1:], "€14K", datetime.datetime(2026, 7, 15))], UPDATE).write.parquet(
        f"{scratch}/salary_updates.parquet"
    )
    found = {r["month"].month: r["wages"] for r in club_wage_costs(spark, scratch).collect()}
    assert found == pytest.approx({6: 30_000, 7: 31_000 + 2_000 * 17, 8: 31_000 + 62_000})
    assert [d.isoformat() for d in month_starts(datetime.date(2026, 12, 1), datetime.date(2027, 1, 1))] == [
        "2026-12-01", "2027-01-01", "2027-02-01"
    ]


def test_many_updates_match_without_shuffling_all_players(spark, data_root, scratch, monkeypatch):
    monkeypatch.setattr(matching, "fits_broadcast", lambda *_: False)
    folder = f"{data_root}/sf0.001"
    players = comparable_players(base.player_rows(spark, folder))
    few = players.limit(5)
    assert matching.known_players(players, few).count() < players.distinct().count() / 2
    table = PlayerTable(spark, scratch)
    table.create(base.player_rows(spark, folder))
    table.apply(base.salary_updates(spark, folder))
    assert_matches_sql(table.read(), PLAYER_UPDATE_JOB_SQL, folder)
