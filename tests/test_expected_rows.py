"""Results written out by hand for small tables invented for the tests."""

import datetime

from rosterkit.operators.updates import late_updates
from rosterkit.plans import reports, transfers
from rosterkit.sources.tables import read_spread

PLAYER = "name string, age string, nationality string, score string, club string, value string, salary string"


def save_players(spark, folder, rows):
    """Write rows of (name, nationality, score, club, value, salary) and a small lookup."""
    rows = [(name, "20", nation, score, club, value, salary) for name, nation, score, club, value, salary in rows]
    spark.createDataFrame(rows, PLAYER).write.parquet(f"{folder}/player_rows.parquet")
    lookup = [("EU'", "Norway"), ("SA'", "Peru"), ("NA'", "Cuba")]
    spark.createDataFrame(lookup, "continent string, country string").write.parquet(
        f"{folder}/country_continents.parquet"
    )


def test_median_salary_by_club(spark, scratch):
    salaries = {"Odd": ["€1K", "€9K", "€2K"], "Even": ["€1K", "€2K", "€3K", "€4K"],
                "Same": ["€5K"] * 9 + ["€7K"], "None": [None, "n/a"], "Some": [None, "€8K"]}
    save_players(spark, scratch, [
        (f"p{k}", "Peru", "50", club, "€1M", salary)
        for club, all_of in salaries.items() for k, salary in enumerate(all_of)
    ])
    found = reports.approx_median_salary_by_club(spark, scratch)
    assert {r["club"]: (r["median_salary"], r["players"]) for r in found.collect()} == {
        "odd": (2000.0, 3), "even": (2000.0, 4), "same": (5000.0, 10), "none": (None, 2), "some": (8000.0, 2),
    }
    assert "percentile" not in found._jdf.queryExecution().toString()


def test_most_valuable_player_and_nationality_mix(spark, scratch):
    save_players(spark, scratch, [
        ("Ada", "Peru", "90", "Reds", "€9M", "€1K"), ("Bo", "Cuba", "80", "Reds", "€120K", "€1K"),
        ("Cy", "Peru", "70", "Reds", "€1M", "€2K"), ("Di", "Norway", "60", "Blues", "€8.5M", "€4K"),
    ])
    best = reports.most_valuable_player(spark, scratch).collect()
    assert len(best) == 1 and "ada" in tuple(best[0]) and "reds" in tuple(best[0])
    top = reports.top_players_by_value(spark, scratch).collect()
    assert [r["name"] for r in top] == ["ada", "di", "cy", "bo"]


def test_late_updates_at_the_limit(spark):
    start = datetime.datetime(2026, 6, 1, 12)
    hours = lambda n: start + datetime.timedelta(hours=n)
    rows = [
        (1, start, hours(48)),  # exactly at the limit: not late
        (2, start, hours(48) + datetime.timedelta(microseconds=1)),
        (3, start, hours(72)), (3, start, hours(72)),  # delivered twice
        (4, start, hours(1)),
    ]
    df = spark.createDataFrame(rows, "update_id long, updated_at timestamp, received_at timestamp")
    late = late_updates(df)
    assert sorted((r["update_id"], round(r["delay_hours"], 3)) for r in late.collect()) == [(2, 48.0), (3, 72.0)]
    plan = late._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Filter")


def test_scans_are_spread_only_on_request(spark, scratch):
    spark.range(100).coalesce(1).write.parquet(f"{scratch}/t.parquet")
    assert read_spread(spark, scratch, "t").rdd.getNumPartitions() == 1
    assert read_spread(spark, scratch, "t", 5).rdd.getNumPartitions() == 5


def test_transfers_between_files(spark, scratch):
    # Made-up deliveries for the test: a later line wins, a file is skipped, a club is left.
    rows = [(1, 7, "2026-06-01", "FC A", "€1M"), (2, 7, "2026-06-01", "FC B", "€2M"),
            (3, 7, "2026-09-01", "fc\u00a0b ", "€3M"), (4, 8, "2026-06-01", "FC B", "€1K"),
            (5, 8, "2026-07-15", None, None), (5, 8, "2026-07-15", None, None), (6, 9, "2026-09-01", "X", "€1")]
    spark.createDataFrame(rows, "line_id long, player_id long, d string, club string, value string").selectExpr(
        "line_id", "player_id", "date(d) AS delivered_on", "club", "value"
    ).write.parquet(f"{scratch}/player_deliveries.parquet")
    changes = transfers.transfer_value_changes(spark, scratch).orderBy("player_id").collect()
    assert [(r.player_id, str(r.from_date), str(r.to_date), r.change) for r in changes] == [
        (7, "2026-06-01", "2026-09-01", 1_000_000), (8, "2026-06-01", "2026-07-15", None)]
    balance = transfers.club_transfer_balance(spark, scratch).collect()
    assert sorted(map(tuple, balance), key=str) == [("fcb", 0, 1, 0.0, 0.0), (None, 1, 0, 0.0, 0.0)]
