"""The approximate reports stay within their error bounds of the exact answers."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rosterkit.plans import base, reports


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_distinct_players_within_five_percent(spark, folder):
    est = {r.nationality: r.estimated_players for r in
           reports.approx_distinct_players_by_nationality(spark, folder).collect()}
    exact_df = (base.cleaned_players(spark, folder).groupBy("nationality", "name", "age", "club").count()
                .groupBy("nationality").count())
    exact = {r.nationality: r["count"] for r in exact_df.collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n, (k, est[k], n)


def check_rank_bound(values, q, got):
    values = sorted(values)
    n = len(values)
    if n == 0:
        assert got is None
        return
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(values) if v == got]
    assert positions, (got, q)
    assert min(abs(p - target) for p in positions) <= 0.01 * n, (got, q, n)


def test_value_quantiles_rank_bound(spark, folder):
    rows = reports.approx_value_quantiles(spark, folder).collect()
    data = reports._continents(spark, folder).select("combined_continent", F.col("value").cast("double"))
    groups = defaultdict(list)
    for r in data.collect():
        if r.value is not None:
            groups[r.combined_continent].append(r.value)
    assert {r.combined_continent for r in rows} == set(
        r.combined_continent for r in data.select("combined_continent").distinct().collect()
    )
    for r in rows:
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            check_rank_bound(groups[r.combined_continent], q, r[name])


def test_median_salary_rank_bound(spark, folder):
    rows = reports.approx_median_salary_by_club(spark, folder).collect()
    data = base.cleaned_players(spark, folder).select("club", F.col("salary").cast("double"))
    groups, counts = defaultdict(list), defaultdict(int)
    for r in data.collect():
        counts[r.club] += 1
        if r.salary is not None:
            groups[r.club].append(r.salary)
    assert {r.club for r in rows} == set(counts)
    for r in rows:
        assert r.players == counts[r.club]
        check_rank_bound(groups[r.club], 0.5, r.median_salary)
