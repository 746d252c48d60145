"""The stored player history equals one built file by file in plain Python."""

import datetime
import random

import pytest

from rosterkit.plans.history import PlayerHistory

LINE = (
    "line_id long, player_id long, name string, age string, nationality string, "
    "score string, club string, value string, salary string"
)
DATES = [datetime.date(2026, month, 1) for month in (1, 2, 3, 4, 5)]


def made_files(seed):
    """Invented files: players come, go and return, and some stand there twice."""
    draw, line = random.Random(seed), 0
    for date in DATES:
        lines = []
        for player in range(12):
            for _ in range(draw.choice([0, 1, 1, 1, 2])):
                club = draw.choice(["Real X", " real x ", "REAL X", "other", None])
                lines.append((line, player, "A. B", "20", None, "n/a", club, "€1M", draw.choice(["€5K", "€5,000"])))
                line += 1
        yield date, draw.sample(lines, len(lines))


def expected_periods(files):
    """Periods by player: dates of first file and next file after, and the club."""
    done, running = [], {}
    for date, lines in files:
        states = {}
        for line in sorted(lines):
            states[line[1]] = line[6] and line[6].replace(" ", "").replace(" ", "").lower()
        for player in [*running]:
            since, club = running[player]
            if player not in states or states[player] != club:
                done.append((player, since, date, club))
                del running[player]
        for player, club in states.items():
            running.setdefault(player, (date, club))
    return {*done, *((p, since, None, club) for p, (since, club) in running.items())}


def periods(history):
    rows = history.read().collect()
    found = {(r.player_id, r.valid_from, r.valid_to, r.club) for r in rows}
    assert len(found) == len(rows)
    assert {(r.name, r.age, r.nationality, r.score, r.value, r.salary) for r in rows} <= {
        ("a.b", 20, None, None, 1_000_000, 5_000)
    }
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_history_equals_plain_python(spark, scratch, seed):
    history, files = PlayerHistory(spark, scratch), [*made_files(seed)]
    for date, lines in files:
        assert history.load(spark.createDataFrame(lines, LINE), date)
    expected = expected_periods(files)
    assert periods(history) == expected
    # Any file loaded again changes nothing, and no superseded table is left.
    for date, lines in files:
        assert not PlayerHistory(spark, scratch).load(spark.createDataFrame(lines, LINE), date)
    assert periods(history) == expected
    assert history.store.unused() == []


def test_files_come_in_order(spark, scratch):
    history = PlayerHistory(spark, scratch)
    lines = spark.createDataFrame([(1, 1, "a", None, None, None, None, None, None)], LINE)
    history.load(lines, DATES[1])
    with pytest.raises(ValueError, match="comes after"):
        history.load(lines, DATES[0])
