"""Report queries over the cleaned, enriched player table.

Rows count once per matching lookup row, or once without a match, and repeated
player rows count each time. Text keys order by Unicode code point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterkit.functions.amounts import parse_legacy_amount
from rosterkit.operators import reports as rp
from rosterkit.plans import base
from rosterkit.plans.base import (
    CLEANED_PLAYERS_SQL,
    ENRICHED_PLAYERS_SQL,
    sql_cleaned,
    sql_combined,
    sql_legacy_amount,
)

# Relative error of the quantile sketches: 1/1000 of a group's size in rank.
QUANTILE_ACCURACY = 1000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01

CLEANED = f"({CLEANED_PLAYERS_SQL}) cleaned"


def _cleaned(spark: SparkSession, folder: str) -> DataFrame:
    return base.cleaned_players(spark, folder)


def _continents(spark: SparkSession, folder: str) -> DataFrame:
    return rp.with_combined_continent(_cleaned(spark, folder))


# --- totals per group -------------------------------------------------------


def nationality_value_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total value, total salary and row count for every cleaned nationality."""
    return rp.group_measures(
        _cleaned(spark, folder),
        "nationality",
        {
            "total_value": rp.total("value"),
            "total_salary": rp.total("salary"),
            "players": F.count(F.lit(1)),
        },
    )


NATIONALITY_VALUE_TOTALS_SQL = f"""
SELECT nationality, CAST(sum(value) AS DOUBLE) AS total_value,
  CAST(sum(salary) AS DOUBLE) AS total_salary, count(*) AS players
FROM {CLEANED} GROUP BY nationality
"""


def club_max_value(spark: SparkSession, folder: str) -> DataFrame:
    """The value of every club's most valuable player row, and the club's rows."""
    return rp.group_measures(
        _cleaned(spark, folder),
        "club",
        {"max_value": rp.largest("value"), "players": F.count(F.lit(1))},
    )


CLUB_MAX_VALUE_SQL = f"""
SELECT club, CAST(max(value) AS DOUBLE) AS max_value, count(*) AS players
FROM {CLEANED} GROUP BY club
"""


def continent_avg_score(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating per continent, North and South America together."""
    return rp.group_measures(
        _continents(spark, folder),
        "combined_continent",
        {"avg_score": rp.mean("score"), "players": F.count(F.lit(1))},
    )


CONTINENT_AVG_SCORE_SQL = f"""
SELECT {sql_combined('continent')} AS combined_continent,
  CAST(avg(score) AS DOUBLE) AS avg_score, count(*) AS players
FROM {CLEANED} GROUP BY 1
"""


def continent_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per continent: rows, distinct nationalities, mean rating, value and salary totals."""
    return rp.group_measures(
        _continents(spark, folder),
        "combined_continent",
        {
            "players": F.count(F.lit(1)),
            "nationalities": F.count_distinct("nationality"),
            "avg_score": rp.mean("score"),
            "total_value": rp.total("value"),
            "total_salary": rp.total("salary"),
        },
    )


CONTINENT_SUMMARY_SQL = f"""
SELECT {sql_combined('continent')} AS combined_continent, count(*) AS players,
  count(DISTINCT nationality) AS nationalities, CAST(avg(score) AS DOUBLE) AS avg_score,
  CAST(sum(value) AS DOUBLE) AS total_value, CAST(sum(salary) AS DOUBLE) AS total_salary
FROM {CLEANED} GROUP BY 1
"""


# --- ranked player rows -----------------------------------------------------

PLAYER_ORDER = ("name", "club", "nationality")


def top_players_by_value(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most valuable player rows, ranked; ties by name, club, nationality."""
    rows = _cleaned(spark, folder).select(
        "name", "club", "nationality", F.col("value").cast("double").alias("value")
    )
    order = [rp.descending("value"), *[rp.ascending(c) for c in PLAYER_ORDER]]
    return rp.ranked_top_k(rows, order, k).withColumn("rank", F.col("rank").cast("int"))


TOP_PLAYERS_BY_VALUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY value DESC NULLS LAST, name NULLS LAST,
    club NULLS LAST, nationality NULLS LAST) AS INTEGER) AS rank,
  name, club, nationality, CAST(value AS DOUBLE) AS value
FROM {CLEANED}
ORDER BY rank LIMIT 10
"""


def top_players_per_club(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` most valuable player rows of every club, ranked within the club."""
    rows = _cleaned(spark, folder).select(
        "club", "name", "nationality", F.col("value").cast("double").alias("value")
    )
    order = [rp.descending("value"), rp.ascending("name"), rp.ascending("nationality")]
    return rp.top_k_per_group(rows, ["club"], order, k).select(
        "club", F.col("rank").cast("int").alias("rank"), "name", "nationality", "value"
    )


TOP_PLAYERS_PER_CLUB_SQL = f"""
SELECT club, rank, name, nationality, value FROM (
  SELECT club, CAST(row_number() OVER (PARTITION BY club ORDER BY value DESC NULLS LAST,
      name NULLS LAST, nationality NULLS LAST) AS INTEGER) AS rank,
    name, nationality, CAST(value AS DOUBLE) AS value
  FROM {CLEANED}
) WHERE rank <= 3
"""


def most_valuable_player(spark: SparkSession, folder: str) -> DataFrame:
    """The single most valuable player row, with club and nationality."""
    rows = _cleaned(spark, folder).select(
        "name", "club", "nationality", F.col("value").cast("double").alias("value")
    )
    order = [rp.descending("value"), *[rp.ascending(c) for c in PLAYER_ORDER]]
    return rp.top_k(rows, order, 1)


MOST_VALUABLE_PLAYER_SQL = f"""
SELECT name, club, nationality, CAST(value AS DOUBLE) AS value FROM {CLEANED}
ORDER BY value DESC NULLS LAST, name NULLS LAST, club NULLS LAST, nationality NULLS LAST
LIMIT 1
"""


# --- approximate measures ---------------------------------------------------


def approx_distinct_players_by_nationality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct players (name, age, club) per nationality, by HyperLogLog++."""
    player = F.struct("name", "age", "club")
    return rp.group_measures(
        _cleaned(spark, folder),
        "nationality",
        {"estimated_players": F.approx_count_distinct(player, DISTINCT_RSD).cast("double")},
    )


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 25th, 50th, 90th and 99th percentiles of value per continent."""
    rows = _continents(spark, folder).withColumn("value", F.col("value").cast("double"))
    q = F.percentile_approx("value", [0.25, 0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    grouped = rows.groupBy("combined_continent").agg(q.alias("q"))
    return grouped.select(
        "combined_continent",
        *[F.col("q").getItem(i).alias(n) for i, n in enumerate(["p25", "p50", "p90", "p99"])],
    )


def approx_median_salary_by_club(spark: SparkSession, folder: str) -> DataFrame:
    """Median salary and row count of every club.

    Equal salaries are counted before anything is ranked, so a club costs one
    row per distinct salary, however many players it has. The median is the
    smallest salary that at least half of the club's known salaries do not
    exceed; a club without known salaries has a null median.
    """
    counts = (
        _cleaned(spark, folder)
        .groupBy("club", F.col("salary").cast("double").alias("salary"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("known", F.when(F.col("salary").isNotNull(), F.col("rows")).otherwise(0))
    )
    club = Window.partitionBy("club")
    upto = club.orderBy(F.asc_nulls_last("salary")).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumn("upto", F.sum("known").over(upto)).withColumn(
        "all_known", F.sum("known").over(club)
    )
    middle = F.when(2 * F.col("upto") >= F.col("all_known"), F.col("salary"))
    return ranked.groupBy("club").agg(
        F.min(middle).alias("median_salary"), F.sum("rows").alias("players")
    )


# --- top-k reports ----------------------------------------------------------


def _group_top(
    spark: SparkSession, folder: str, by: str, name: str, measure: Column, k: int
) -> DataFrame:
    source = _continents(spark, folder) if by == "combined_continent" else _cleaned(spark, folder)
    return rp.group_top_k(source, by, name, measure, k)


def _sql_group_top(key: str, measure: str, name: str, k: int, source: str = CLEANED) -> str:
    return f"""
SELECT {key} AS k, {measure} AS {name} FROM {source} GROUP BY 1
ORDER BY {name} DESC NULLS LAST, k NULLS LAST LIMIT {k}
"""


def _renamed(sql: str, key: str, name: str) -> str:
    return f"SELECT k AS {key}, {name} FROM ({sql})"


def top_countries(spark: SparkSession, folder: str) -> DataFrame:
    """The three nationalities with the largest total market value."""
    return _group_top(spark, folder, "nationality", "total_value", rp.total("value"), 3)


TOP_COUNTRIES_SQL = _renamed(
    _sql_group_top("nationality", "CAST(sum(value) AS DOUBLE)", "total_value", 3),
    "nationality",
    "total_value",
)


def top_countries_by_salary(spark: SparkSession, folder: str) -> DataFrame:
    """The three nationalities whose players earn the largest total salary."""
    return _group_top(spark, folder, "nationality", "total_salary", rp.total("salary"), 3)


TOP_COUNTRIES_BY_SALARY_SQL = _renamed(
    _sql_group_top("nationality", "CAST(sum(salary) AS DOUBLE)", "total_salary", 3),
    "nationality",
    "total_salary",
)


def top_clubs(spark: SparkSession, folder: str) -> DataFrame:
    """The five clubs with the largest total market value; the null club competes."""
    return _group_top(spark, folder, "club", "total_value", rp.total("value"), 5)


TOP_CLUBS_SQL = _renamed(
    _sql_group_top("club", "CAST(sum(value) AS DOUBLE)", "total_value", 5), "club", "total_value"
)


def top_clubs_by_salary(spark: SparkSession, folder: str) -> DataFrame:
    """The five clubs that spend most on salaries."""
    return _group_top(spark, folder, "club", "total_salary", rp.total("salary"), 5)


TOP_CLUBS_BY_SALARY_SQL = _renamed(
    _sql_group_top("club", "CAST(sum(salary) AS DOUBLE)", "total_salary", 5),
    "club",
    "total_salary",
)


def club_with_top_player(spark: SparkSession, folder: str) -> DataFrame:
    """The club holding the single most valuable player, with that value."""
    return _group_top(spark, folder, "club", "max_value", rp.largest("value"), 1)


CLUB_WITH_TOP_PLAYER_SQL = _renamed(
    _sql_group_top("club", "CAST(max(value) AS DOUBLE)", "max_value", 1), "club", "max_value"
)


def best_continent(spark: SparkSession, folder: str) -> DataFrame:
    """The continent with the highest mean rating, the Americas counted together."""
    return _group_top(spark, folder, "combined_continent", "avg_score", rp.mean("score"), 1)


BEST_CONTINENT_SQL = _renamed(
    _sql_group_top(sql_combined("continent"), "CAST(avg(score) AS DOUBLE)", "avg_score", 1),
    "combined_continent",
    "avg_score",
)


def legacy_top_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Top countries by value with amounts read the legacy way."""
    cleaned = base.cleaned_players(spark, folder, amount_reader=parse_legacy_amount)
    return rp.group_top_k(cleaned, "nationality", "total_value", rp.total("value"), 3)


LEGACY_TOP_COUNTRIES_SQL = _renamed(
    _sql_group_top(
        "nationality",
        "CAST(sum(value) AS DOUBLE)",
        "total_value",
        3,
        source=f"({sql_cleaned(f'({ENRICHED_PLAYERS_SQL}) enriched', sql_legacy_amount)}) cleaned",
    ),
    "nationality",
    "total_value",
)


# --- squad profiles ---------------------------------------------------------


def club_nationality_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How international each squad is.

    Per cleaned club (null club a group of its own): ``players`` rows,
    ``nationalities`` distinct cleaned nationalities, ``top_nationality`` the
    most frequent one (ties by nationality ascending) and ``top_share`` its
    share of the club's rows. Counted per (club, nationality) first, so each
    step combines on the map side.
    """
    per_pair = _cleaned(spark, folder).groupBy("club", "nationality").agg(F.count(F.lit(1)).alias("n"))
    top = F.min_by("nationality", F.struct((-F.col("n")).alias("m"), F.col("nationality")))
    grouped = per_pair.groupBy("club").agg(
        F.sum("n").alias("players"),
        F.count(F.lit(1)).alias("nationalities"),
        top.alias("top_nationality"),
        F.max("n").alias("top_rows"),
    )
    return grouped.select(
        "club",
        "players",
        "nationalities",
        "top_nationality",
        (F.col("top_rows") / F.col("players")).alias("top_share"),
    )


CLUB_NATIONALITY_MIX_SQL = f"""
SELECT club, sum(n) AS players, count(*) AS nationalities,
  arg_min(nationality, (-n, nationality)) AS top_nationality,
  CAST(max(n) AS DOUBLE) / sum(n) AS top_share
FROM (SELECT club, nationality, count(*) AS n FROM {CLEANED} GROUP BY club, nationality)
GROUP BY club
"""


def value_to_salary_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Per club, market value per euro of weekly wage.

    ``total_value`` and ``total_salary`` sum the readable amounts;
    ``value_per_wage`` is their quotient, null when the wage total is null or
    zero.
    """
    grouped = rp.group_measures(
        _cleaned(spark, folder),
        "club",
        {"total_value": rp.total("value"), "total_salary": rp.total("salary")},
    )
    ratio = F.when(F.col("total_salary") != 0, F.col("total_value") / F.col("total_salary"))
    return grouped.withColumn("value_per_wage", ratio)


VALUE_TO_SALARY_RATIO_SQL = f"""
SELECT club, total_value, total_salary,
  CASE WHEN total_salary <> 0 THEN total_value / total_salary END AS value_per_wage
FROM (
  SELECT club, CAST(sum(value) AS DOUBLE) AS total_value, CAST(sum(salary) AS DOUBLE) AS total_salary
  FROM {CLEANED} GROUP BY club
)
"""

# Width of an age band in years.
AGE_BAND_YEARS = 5


def age_band_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per combined continent and five-year age band: rows, mean rating, total value.

    ``age_band`` is the band's first year (20 covers 20 to 24), null for
    rows without a readable age.
    """
    rows = _continents(spark, folder).withColumn(
        "age_band", (F.floor(F.col("age") / AGE_BAND_YEARS) * AGE_BAND_YEARS).cast("int")
    )
    return rows.groupBy("combined_continent", "age_band").agg(
        F.count(F.lit(1)).alias("players"),
        rp.mean("score").alias("avg_score"),
        rp.total("value").alias("total_value"),
    )


AGE_BAND_SUMMARY_SQL = f"""
SELECT {sql_combined('continent')} AS combined_continent,
  CAST(floor(age / {AGE_BAND_YEARS}) * {AGE_BAND_YEARS} AS INTEGER) AS age_band,
  count(*) AS players, CAST(avg(score) AS DOUBLE) AS avg_score,
  CAST(sum(value) AS DOUBLE) AS total_value
FROM {CLEANED} GROUP BY 1, 2
"""
