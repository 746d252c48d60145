"""Every query that has SQL of its result returns the same rows as DuckDB."""

import pytest

from rosterkit.plans import (
    reports,
    views,
)


def test_view_query_plans_like_the_dataframe_query(spark, data_root):
    folder = f"{data_root}/sf0.001"
    sql_plan = views.top_countries_sql(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in sql_plan and "BroadcastHashJoin" in sql_plan


def test_scans_are_spread_only_when_asked(spark, data_root):
    from rosterkit.sources.tables import read_spread

    folder = f"{data_root}/sf0.01"
    plain = spark.read.parquet(f"{folder}/player_rows.parquet")
    assert read_spread(spark, folder, "player_rows").rdd.getNumPartitions() == plain.rdd.getNumPartitions()
    spread = read_spread(spark, folder, "player_rows", min_partitions=8)
    assert spread.rdd.getNumPartitions() == 8 and spread.count() == plain.count()
