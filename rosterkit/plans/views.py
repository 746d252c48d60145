"""Spark SQL over the cleaned player table, registered as a session view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterkit.plans import base
from rosterkit.plans.reports import TOP_COUNTRIES_SQL

# Name under which the cleaned, enriched player table is registered.
CLEANED_VIEW = "cleaned_players"

# The top-countries report in Spark SQL over the registered view.
TOP_COUNTRIES_SPARK_SQL = f"""
SELECT nationality, CAST(SUM(value) AS DOUBLE) AS total_value
FROM {CLEANED_VIEW}
GROUP BY nationality
ORDER BY total_value DESC NULLS LAST, nationality ASC NULLS LAST
LIMIT 3
"""


def register_cleaned(spark: SparkSession, folder: str, name: str = CLEANED_VIEW) -> str:
    """Register the cleaned player table as the temporary view ``name``.

    The view stores no data: every query over it is planned from the Parquet
    tables, with the same pushdown and pruning as the DataFrame queries.
    """
    base.cleaned_players(spark, folder).createOrReplaceTempView(name)
    return name


def top_countries_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The three nationalities with the largest total value, written in Spark SQL."""
    register_cleaned(spark, folder)
    return spark.sql(TOP_COUNTRIES_SPARK_SQL)


TOP_COUNTRIES_SQL_SQL = TOP_COUNTRIES_SQL
