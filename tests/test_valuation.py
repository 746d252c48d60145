"""The value model against an ordinary least-squares fit by numpy."""

import math

import numpy as np
import pytest

from rosterkit.operators.cleanse import clean_table
from rosterkit.operators.valuation import ValueModel, value_players
from rosterkit.plans import base
from rosterkit.plans.valuation import fair_value_model

PLAYER = "name string, age int, score int, value double"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_model_equals_least_squares(spark, data_root, scratch, scale):
    folder = f"{data_root}/{scale}"
    rows = fair_value_model(spark, folder, f"{scratch}/model").collect()
    assert len(rows) == clean_table(base.player_rows(spark, folder)).count()
    fitted = [r for r in rows if r.value and r.value > 0 and r.age is not None and r.score is not None]
    terms = np.array([(1, r.score, r.age, r.age**2) for r in fitted], float)
    logs = np.log([float(r.value) for r in fitted])
    weights = np.linalg.lstsq(terms, logs)[0]
    assert [math.log(r.expected_value) for r in fitted] == pytest.approx((terms @ weights).tolist(), abs=1e-8)
    assert np.mean([math.log(r.ratio) for r in fitted]) == pytest.approx(0, abs=1e-9)
    for r in rows:
        known = r.age is not None and r.score is not None
        assert (r.expected_value is not None) == known and (r.ratio is not None) == (known and r.value is not None)
    # A later file is valued with the stored model.
    later = spark.createDataFrame([("a", 25, 70, None), ("b", None, 70, 5.0)], PLAYER)
    first, second = value_players(later, ValueModel.load(spark, f"{scratch}/model")).collect()
    assert math.log(first.expected_value) == pytest.approx(weights @ [1, 70, 25, 625], abs=1e-8)
    assert first.ratio is second.expected_value is second.ratio is None


def test_no_rows_and_rows_that_leave_the_model_open(spark):
    nothing = spark.createDataFrame([("a", 20, 50, 0.0), ("b", 20, None, 5.0)], PLAYER)
    assert ValueModel.fit(nothing) is None
    assert [r.expected_value for r in value_players(nothing, None).collect()] == [None, None]
    alike = spark.createDataFrame([("a", 20, 50, 100.0), ("b", 20, 50, 100.0)], PLAYER)
    assert [r.ratio for r in value_players(alike, ValueModel.fit(alike)).collect()] == pytest.approx([1, 1])
