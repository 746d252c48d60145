"""Matching of updates to players and of nationalities to countries."""

import random
import re

from rosterkit.operators.cleanse import comparable_players
from rosterkit.operators.matching import known_players, match_players, resolve_names

PLAYER = "name string, age string, nationality string, score string, club string, value string, salary string"


def test_every_outcome_of_a_match(spark):
    players = [
        ("A. One", "20", "X", "50", "Club", "€1M", None),
        (" a. one", "20", "x", "50", "CLUB", "€1,000K", None),  # the same player again
        ("B. Two", "20", "X", "50", "Club", "€1M", None),
        ("B. Two", "21", "X", "50", "Club", "€1M", None),
        ("C. Three", "20", "X", "50", None, "€1M", None),
    ]
    updates = [
        (1, "A. ONE", "20", "X", "50", "Club", "€1M", None),
        (2, "A. One", "21", "X", None, "Club ", "€2M", None),
        (3, "B. Two", "22", "X", "50", "Club", "€1M", None),
        (4, "B. Two", "21", "X", "50", "Club", "€1M", None),
        (5, "C. Three", "20", "X", "50", None, "€1M", None),
        (6, "C. Three", "21", "X", "50", None, "€1M", None),
        (7, "D. Four", "21", "X", "50", "Club", "€1M", None),
    ]
    known = known_players(comparable_players(spark.createDataFrame(players, PLAYER)))
    new = comparable_players(spark.createDataFrame(updates, f"update_id long, {PLAYER}"))
    found = {r.update_id: (r.match, r.old and tuple(r.old)) for r in match_players(new, known).collect()}
    assert found == {
        1: ("same", None), 2: ("changed", (20, 50, 1_000_000)), 3: ("ambiguous", None),
        4: ("same", None), 5: ("same", None), 6: ("new", None), 7: ("new", None),
    }


def test_players_of_one_name_are_counted_before_they_meet(spark):
    """20,000 players share a name: each task passes on one row for all of them."""
    known = spark.range(20_000).selectExpr(
        "'a' AS name", "'x' AS nationality", "'c' AS club", "CAST(id AS int) AS age",
        "50 AS score", "CAST(1 AS decimal(20,2)) AS value",
    )
    update = known.limit(1).selectExpr("*", "1L AS update_id").withColumn("age", known["age"] - 1)
    matched = match_players(update, known)
    assert [r.match for r in matched.collect()] == ["ambiguous"]
    plan = matched._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan and "partial_min" in plan and "collect" not in plan


def plain_form(text):
    return re.sub(r"\s+", " ", text.lower()).strip()


def plain_words(text):
    return {w for w in re.split(r"[\W_]+", text) if w}


def test_names_resolve_as_in_plain_python(spark):
    draw = random.Random(5)
    stems = ["Nor", "Sür", "Republic", "of", "Isles", "the", "And", "2"]
    lookup = [(" ".join(draw.sample(stems, draw.randint(1, 4))), draw.choice(["AF'", "AS'", "EU'"])) for _ in range(25)]
    lookup += [(lookup[0][0].upper() + " ", "OC'"), ("'-'", "EU'")]
    names = {"", "  ", "'-'", "Nowhere", "Republic of Nowhere"}
    for _ in range(150):
        words = draw.sample(stems, draw.randint(1, 4))
        names.add("".join(draw.choice([w, w.upper(), w.lower()]) + draw.choice([" ", "  ", " ", ", "]) for w in words))
    forms: dict[str, set] = {}
    for country, code in lookup:
        forms.setdefault(plain_form(country), set()).add(code.strip("'"))

    def meant(name):
        form = plain_form(name)
        if not plain_words(form):
            return None, None
        fits = [form] if form in forms else [f for f in forms if plain_words(form) <= plain_words(f)]
        if len(fits) != 1:
            return None, None
        codes = forms[fits[0]]
        return fits[0], min(codes) if len(codes) == 1 else None

    df = spark.createDataFrame([(n, 1) for n in names], "nationality string, players long")
    table = spark.createDataFrame(lookup, "country string, continent string")
    found = resolve_names(df, "nationality", table, "country", "continent").collect()
    assert {r.nationality: (r.country, r.continent) for r in found} == {n: meant(n) for n in names}
    assert len({meant(n) for n in names}) > 8
