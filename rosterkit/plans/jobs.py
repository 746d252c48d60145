"""Jobs that read the player tables and write CSV outputs.

The report job adds continents to the players, exports them by continent,
merges the salary updates, exports the merged table, cleans it and writes the
top-k reports. Every output is replaced whole with Spark's overwrite mode, so
running a job again after it was stopped part way leaves the same outputs as
one uninterrupted run. Tables that feed more than one output are staged once
as Parquet in the shared work folder instead of being recomputed, and removed
when the job ends.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.functions.codes import strip_apostrophes
from rosterkit.functions.text import blank_to_null
from rosterkit.operators.cleanse import PLAYER_COLUMNS, PLAYER_KEYS, clean_table
from rosterkit.operators.lookup import enrich_players
from rosterkit.operators.merge import staged_upsert, upsert
from rosterkit.operators.reports import Report, report_rows
from rosterkit.plans import base
from rosterkit.plans.base import ENRICHED_PLAYERS_SQL, sql_cleaned, sql_combined
from rosterkit.plans.merging import UPSERT_MERGE_NULL_SAFE_SQL
from rosterkit.sources.csv import (
    read_csv,
    read_csv_by_header,
    text_schema,
    write_csv,
    write_partitioned_csv,
)
from rosterkit.sources.tables import run_folder, staging_folder

# The four reports of the job, measuring market value.
VALUE_REPORTS = (
    Report("top_countries", "nationality", "total_value", 3, "total_value"),
    Report("club_with_top_player", "club", "max_value", 1, "max_value"),
    Report("top_clubs", "club", "total_value", 5, "total_value"),
    Report("best_continent", "combined_continent", "avg_score", 1, "avg_score"),
)

# The same reports with salary as the summed measure.
SALARY_REPORTS = (
    Report("top_countries_by_salary", "nationality", "total_salary", 3, "total_salary"),
    Report("club_with_top_player", "club", "max_value", 1, "max_value"),
    Report("top_clubs_by_salary", "club", "total_salary", 5, "total_salary"),
    Report("best_continent", "combined_continent", "avg_score", 1, "avg_score"),
)

ENRICHED_COLUMNS = (*PLAYER_COLUMNS, "continent")
MERGED_COLUMNS = (*PLAYER_KEYS, "salary")


@dataclass(frozen=True)
class JobOutputs:
    """Where the report job writes, below one root folder."""

    root: str

    @property
    def players_by_continent(self) -> str:
        return f"{self.root}/players_by_continent"

    @property
    def merged_players(self) -> str:
        return f"{self.root}/merged_players"

    @property
    def report_rows(self) -> str:
        return f"{self.root}/report_rows"

    def report(self, name: str) -> str:
        return f"{self.root}/reports/{name}"


def export_by_continent(players: DataFrame, lookup: DataFrame, output: str) -> None:
    """Write players with their continent as CSV, one folder per continent."""
    write_partitioned_csv(enrich_players(players, lookup), output, "continent", few_values=True)


def merged_players(
    players: DataFrame, lookup: DataFrame, updates: DataFrame, staging: str | None = None
) -> DataFrame:
    """Enriched players with the salary updates merged in, null keys equal.

    With ``staging`` the merge is stored there as Parquet while it is
    computed (:func:`staged_upsert`), so the player table is read once and
    the result is read back from the stored parts.
    """
    keyed = updates.withColumn("continent", strip_apostrophes("continent"))
    enriched = enrich_players(players, lookup)
    values = keyed.select(*PLAYER_KEYS, "salary")
    if staging is not None:
        return staged_upsert(enriched, values, PLAYER_KEYS, staging, null_safe=True)
    return upsert(enriched, values, PLAYER_KEYS, null_safe=True)


def run_report_job(
    players: DataFrame,
    lookup: DataFrame,
    updates: DataFrame,
    output: str,
    *,
    reports: Sequence[Report] = VALUE_REPORTS,
) -> DataFrame:
    """Run the whole report job into ``output`` and return the report rows.

    Writes, each replacing what the path held:

    - ``players_by_continent/continent=<code>/``: enriched players as CSV;
    - ``merged_players/``: the merged table as CSV, as many files as needed;
    - ``report_rows/``: the rows of all reports as Parquet;
    - ``reports/<name>/``: each report as one CSV file, in rank order.

    Returns the written report rows, ``(report, rank, key, measure)``. The
    merged table is staged while it is computed, so that the export and the
    reports share one merge; the staged copy goes when the job ends.
    """
    spark = players.sparkSession
    outputs = JobOutputs(output.rstrip("/"))

    export_by_continent(players, lookup, outputs.players_by_continent)

    with staging_folder(spark) as staging:
        merged = merged_players(players, lookup, updates, staging=staging)
        write_csv(merged, outputs.merged_players, single_file=False)
        report_rows(clean_table(merged), reports).write.mode("overwrite").parquet(outputs.report_rows)

    rows = spark.read.parquet(outputs.report_rows)
    for r in reports:
        table = rows.filter(F.col("report") == r.name).select(
            "rank", F.col("key").alias(r.dimension), F.col("measure").alias(r.column)
        )
        write_csv(table, outputs.report(r.name), order_by=["rank"])
    return rows.select("report", F.col("rank").cast("int").alias("rank"), "key", "measure")


def read_report_outputs(spark: SparkSession, output: str) -> dict[str, DataFrame]:
    """Read back the written outputs of :func:`run_report_job`, as text."""
    outputs = JobOutputs(output.rstrip("/"))
    return {
        "players_by_continent": read_csv(
            spark, outputs.players_by_continent, schema=text_schema(ENRICHED_COLUMNS), partitions=["continent"]
        ),
        "merged_players": read_csv(
            spark, outputs.merged_players, schema=text_schema(MERGED_COLUMNS)
        ),
    }


def _report_job(spark: SparkSession, folder: str, reports: Sequence[Report], name: str) -> DataFrame:
    return run_report_job(
        base.player_rows(spark, folder),
        base.country_continents(spark, folder),
        base.salary_updates(spark, folder),
        run_folder(spark, name),
        reports=reports,
    )


def player_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job with market value as the summed measure."""
    return _report_job(spark, folder, VALUE_REPORTS, "player-report-job")


def player_report_job_salary(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job with salary as the summed measure: income and spending reports."""
    return _report_job(spark, folder, SALARY_REPORTS, "player-report-job-salary")


def continent_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export enriched players by continent and read the export back, folder values included."""
    out = run_folder(spark, "continent-export")
    export_by_continent(base.player_rows(spark, folder), base.country_continents(spark, folder), out)
    return read_csv(spark, out, schema=text_schema(ENRICHED_COLUMNS), partitions=["continent"])


def salary_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the updates into the enriched players, export as CSV, and read it back."""
    out = run_folder(spark, "salary-merge")
    with staging_folder(spark) as staging:
        merged = merged_players(
            base.player_rows(spark, folder),
            base.country_continents(spark, folder),
            base.salary_updates(spark, folder),
            staging=staging,
        )
        write_csv(merged, out, single_file=False)
    return read_csv(spark, out, schema=text_schema(MERGED_COLUMNS))


# Reasons a player row is set aside, checked in this order.
QUARANTINE_REASONS = (("name", "missing_name"), ("nationality", "missing_nationality"))


@dataclass(frozen=True)
class IngestResult:
    cleaned: DataFrame
    quarantine: DataFrame
    rejected_files: DataFrame


def ingest_player_files(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    required: Sequence[str] = PLAYER_COLUMNS,
) -> IngestResult:
    """Read player CSV files by header, set aside incomplete rows, write a cleaned table.

    Every column is read as text by its header name, in whatever order a file
    has them; a file lacking a required name is rejected whole. Empty text
    counts as null. Rows without a name, or else without a nationality, go
    unchanged to the quarantine with the reason. The rest is cleaned (text
    compacted, amounts and counts parsed) and written as Parquet.

    Outputs below ``output``: ``cleaned/``, ``quarantine/`` and
    ``rejected_files/``, each replaced whole. The CSV files are parsed once:
    the tagged rows are staged as Parquet, both tables are cut from there, and
    the staged rows are removed at the end.
    """
    rows, rejected = read_csv_by_header(spark, source, required)
    rows = rows.withColumns({c: blank_to_null(c) for c in required})
    reason = F.lit(None).cast("string")
    for col, why in reversed(QUARANTINE_REASONS):
        reason = F.when(F.col(col).isNull(), F.lit(why)).otherwise(reason)
    out = output.rstrip("/")
    with staging_folder(spark) as staging:
        rows.withColumn("reason", reason).write.parquet(staging)
        tagged = spark.read.parquet(staging)
        complete = tagged.filter(F.col("reason").isNull()).select(*required)
        clean_table(complete, continent=None).write.mode("overwrite").parquet(f"{out}/cleaned")
        incomplete = tagged.filter(F.col("reason").isNotNull())
        incomplete.select(*required, "reason", "source_file").write.mode("overwrite").parquet(
            f"{out}/quarantine"
        )
    rejected.write.mode("overwrite").parquet(f"{out}/rejected_files")
    return IngestResult(
        spark.read.parquet(f"{out}/cleaned"),
        spark.read.parquet(f"{out}/quarantine"),
        spark.read.parquet(f"{out}/rejected_files"),
    )


# --- SQL of the results (DuckDB) -------------------------------------------------


def _sql_reports(reports: Sequence[Report]) -> str:
    keys = {
        "nationality": "nationality",
        "club": "club",
        "combined_continent": sql_combined("continent"),
    }
    measures = {
        "total_value": "CAST(sum(value) AS DOUBLE)",
        "total_salary": "CAST(sum(salary) AS DOUBLE)",
        "max_value": "CAST(max(value) AS DOUBLE)",
        "avg_score": "CAST(avg(score) AS DOUBLE)",
    }
    parts = [
        f"""SELECT * FROM (
  SELECT '{r.name}' AS report,
    CAST(row_number() OVER (ORDER BY measure DESC NULLS LAST, key NULLS LAST) AS INTEGER) AS rank,
    key, measure
  FROM (SELECT {keys[r.dimension]} AS key, {measures[r.measure]} AS measure FROM cleaned GROUP BY 1)
) WHERE rank <= {r.k}"""
        for r in reports
    ]
    cleaned = sql_cleaned(f"({UPSERT_MERGE_NULL_SAFE_SQL}) merged")
    return f"WITH cleaned AS ({cleaned})\n" + "\nUNION ALL\n".join(parts)


PLAYER_REPORT_JOB_SQL = _sql_reports(VALUE_REPORTS)
PLAYER_REPORT_JOB_SALARY_SQL = _sql_reports(SALARY_REPORTS)


CONTINENT_EXPORT_JOB_SQL = ENRICHED_PLAYERS_SQL
SALARY_MERGE_JOB_SQL = UPSERT_MERGE_NULL_SAFE_SQL
