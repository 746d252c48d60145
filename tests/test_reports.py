from decimal import Decimal

from pyspark.sql import functions as F

from rosterkit.operators import reports as rp

# Made-up cleaned rows for the test.
SCHEMA = "nationality string, club string, continent string, value decimal(20,2), salary decimal(20,2), score int"
ROWS = [
    ("x", "c1", "EU", 10, 1, 50), ("y", "c1", "NA", 10, 2, 60), ("z", None, "SA", 5, 3, 70),
    ("", "c2", None, None, None, None), (None, "c3", "AF", 20, None, 90), ("x", "c2", "EU", None, 4, 40),
]


def frame(spark, rows=ROWS):
    def amount(v):
        return None if v is None else Decimal(v)

    fixed = [(n, c, k, amount(v), amount(s), sc) for n, c, k, v, s, sc in rows]
    return spark.createDataFrame(fixed, SCHEMA)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_ties_by_key_and_null_last(spark):
    got = rp.group_top_k(frame(spark), "nationality", "total", rp.total("value"), 10).collect()
    assert [(r.nationality, r.total) for r in got] == [
        (None, 20.0), ("x", 10.0), ("y", 10.0), ("z", 5.0), ("", None)
    ]


def test_null_group_can_win(spark):
    got = rp.group_top_k(frame(spark), "club", "m", rp.largest("value"), 1).collect()
    assert [(r.club, r.m) for r in got] == [("c3", 20.0)]
    got = rp.group_top_k(frame(spark), "nationality", "m", rp.largest("value"), 1).collect()
    assert [(r.nationality, r.m) for r in got] == [(None, 20.0)]


def test_all_null_measure_and_empty_input(spark):
    rows = [("a", "c", "EU", None, None, None)]
    got = rp.group_top_k(frame(spark, rows), "club", "t", rp.total("value"), 3).collect()
    assert [(r.club, r.t) for r in got] == [("c", None)]
    empty = frame(spark, [])
    assert rp.group_top_k(empty, "club", "t", rp.total("value"), 3).count() == 0


def test_top_k_plans_without_full_sort(spark):
    df = rp.group_top_k(frame(spark), "club", "t", rp.total("value"), 5)
    assert "TakeOrderedAndProject" in plan_of(df)


def test_top_k_does_not_depend_on_partitioning(spark):
    base = rp.group_top_k(frame(spark), "club", "t", rp.total("value"), 2).collect()
    for n in (1, 3, 7):
        again = rp.group_top_k(frame(spark).repartition(n), "club", "t", rp.total("value"), 2).collect()
        assert again == base


def test_top_k_per_group_limits_before_shuffle(spark):
    rows = [(f"n{i}", "c1" if i % 3 else None, "EU", i, 0, 0) for i in range(30)]
    df = rp.top_k_per_group(frame(spark, rows), ["club"], [rp.descending("value"), rp.ascending("nationality")], 3)
    got = sorted((r.club or "", r.rank, r.nationality) for r in df.collect())
    assert got == [("", 1, "n27"), ("", 2, "n24"), ("", 3, "n21"), ("c1", 1, "n29"), ("c1", 2, "n28"), ("c1", 3, "n26")]
    assert "WindowGroupLimit" in plan_of(df)


def test_report_rows_equal_single_reports(spark):
    cleaned = frame(spark)
    reports = [
        rp.Report("by_nat", "nationality", "total_value", 3, "total_value"),
        rp.Report("club_max", "club", "max_value", 1, "max_value"),
        rp.Report("by_club", "club", "total_salary", 5, "total_salary"),
        rp.Report("cont", "combined_continent", "avg_score", 2, "avg_score"),
    ]
    got = {(r.report, r.rank): (r.key, r.measure) for r in rp.report_rows(cleaned, reports).collect()}
    singles = {
        "by_nat": rp.group_top_k(cleaned, "nationality", "m", rp.total("value"), 3),
        "club_max": rp.group_top_k(cleaned, "club", "m", rp.largest("value"), 1),
        "by_club": rp.group_top_k(cleaned, "club", "m", rp.total("salary"), 5),
        "cont": rp.group_top_k(rp.with_combined_continent(cleaned), "combined_continent", "m", rp.mean("score"), 2),
    }
    expected = {}
    for name, df in singles.items():
        for i, r in enumerate(df.collect(), 1):
            expected[(name, i)] = (r[0], r[1])
    assert got == expected
    assert ("cont", 1) in got and got[("cont", 1)] == ("AF", 90.0)


def test_dimension_measures_single_scan(spark):
    plan = plan_of(rp.dimension_measures(frame(spark)))
    assert plan.count("Exchange") == 1


def test_mean_is_over_rows(spark):
    rows = [("a", "c", "EU", 1, 1, 10), ("a", "c", "EU", 1, 1, 20), ("b", "c", "EU", 1, 1, 90)]
    got = rp.group_measures(frame(spark, rows), "continent", {"avg": rp.mean("score")}).first()
    assert got.avg == 40.0
    assert rp.group_measures(frame(spark, rows), "continent", {"n": F.count(F.lit(1))}).first().n == 3
