"""The stored history of reports: later and repeated files change no earlier row."""

import pytest
from pyspark.sql import functions as F

from rosterkit.plans import base
from rosterkit.plans.history import file_dates
from rosterkit.plans.trends import REPORT_TREND_JOB_SQL, ReportHistory
from tests.helpers import assert_matches_sql, rows_of


def test_files_loaded_again_change_nothing(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    deliveries = spark.read.parquet(f"{folder}/player_deliveries.parquet")
    lookup, history = base.country_continents(spark, folder), ReportHistory(spark, scratch)
    files = [(d, deliveries.filter(F.col("delivered_on") == F.lit(d))) for d in file_dates(deliveries)]
    seen = []
    for date, lines in files:
        assert history.load(lines, lookup, date)
        found = rows_of(history.read())
        assert set(seen) < set(found)
        seen = found
    for date, lines in files:
        assert not ReportHistory(spark, scratch).load(lines, lookup, date)
    assert_matches_sql(history.read(), REPORT_TREND_JOB_SQL, folder)
    # Only the ranks of the latest file are kept.
    assert history.store.unused() == [] and len(history.store.state().parts["ranks"]) == 1
    with pytest.raises(ValueError, match="comes after"):
        history.load(files[0][1], lookup, files[0][0].replace(year=2020))
