"""Players are followed through dated player files that carry no number."""

import datetime
from decimal import Decimal

import pandas as pd
import pytest

LINE = "line_id long, name string, age string, nationality string, score string, club string, value string, salary string"
DATES = [datetime.date(2026, month, 1) for month in (1, 6, 12)]

# Invented players. Each line: id, name, age, nationality, score, club, value, salary.
FIRST = [
    (1, "A. Bel", "20", "Garey", "60", "FC One", "€1M", "€5K"),
    (2, "A. Bel", "31", "Garey", "75", "FC One", "€9M", "€50K"),
    (3, "A. Bel", "20", "Garey", "60", "Two", "€1M", "€5K"),
    (4, "C. Dor", "25", "Kexi", None, None, "€2M", "€7K"),
    (5, None, "25", "Kexi", "70", "Two", "€2M", "€7K"),
    (6, "  ", "25", "Kexi", "70", "Two", "€2M", "€7K"),
    (7, "E. Fon", "n/a", "Kexi", "70", "Two", "€2M", "€7K"),
    (7, "E. Fon", "n/a", "Kexi", "70", "Two", "€2M", "€7K"),
]
SECOND = [
    (11, " a.  BEL", "21", "garey", "61", "fc one ", "€1.2M", "€5K"),
    (12, "A. Bel", "31", "Garey", "75", "Three", "€8M", "€60K"),  # another club
    (13, "A. Bel", "20", "Garey", "59", "Two", None, "€6K"),  # another salary
    (14, "C. Dor", "25", "Kexi", "66", "Two", "€2M", "€7K"),
    (15, None, "25", "Kexi", "70", "Two", "€2M", "€7K"),
    (16, "E. Fon", "40", "Kexi", "50", "One", "€1K", "€1K"),  # a namesake of 7
    (17, "E. Fon", "40", "Kexi", "50", "One", "€2K", "€1K"),  # listed twice
]
THIRD = [
    (21, "E. Fon", "30", "Kexi", "70", "Two", "€2M", "€7K"),  # back after a file without
    (22, "C. Dor", "26", "Kexi", "66", "Two", "€2M", "€8K"),
    (23, "G. New", "18", "Kexi", "50", "Two", "€1K", "€1K"),
]
NUMBERS = {
    1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7, 11: 1, 12: 2, 13: 3, 14: 4, 15: 15, 16: 16, 17: 16,
    21: 7, 22: 4, 23: 23,
}


def numbers(registry):
    rows = registry.read().collect()
    found = {r.line_id: r.player_no for r in rows}
    assert len(found) == len(rows)
    return found


def test_only_players_who_are_not_alone_are_put_into_cells(spark, scratch, monkeypatch):
    """Made-up players for the test: two of one club share a name, all others are alone."""
    from itertools import count

    from rosterkit.operators import following

    details = "name string, nationality string, club string, age int, score int, value decimal(20,2), salary decimal(20,2)"
    names = [("twin", 20, 60), ("twin", 30, 70), *((f"p{i}", 25, 65) for i in range(20))]
    rows = [(n, "x", "c", age, score, 100, 5) for n, age, score in names]
    players = spark.createDataFrame([(i, *(r[:5]), *map(Decimal, r[5:])) for i, r in enumerate(rows)], f"player_no long, {details}")
    in_cells, near, numbers = [], following._near, count()

    def counted(old, new, keys):
        in_cells.append(old.count())
        return near(old, new, keys)

    def stage(df):
        path = f"{scratch}/{next(numbers)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    monkeypatch.setattr(following, "_near", counted)
    pairs = following.follow_players(players, players.withColumnRenamed("player_no", "first_line"), stage)
    assert sorted(map(tuple, pairs.collect())) == [(i, i) for i in range(len(rows))]
    assert in_cells == [2, 0]
