"""What each of several filters does to a corpus, in every order they could run.

Each filter leaves a table of the ids that fail it. A document falls at a step
if it fails that filter and none before it, so what any prefix of filters
leaves depends only on the filters that each document fails. Semi and anti
joins with the id tables split the corpus by them, filter after filter; every
prefix's survivors, removals and losses are then sums over these few groups.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.functions.text import ASCII_WHITESPACE
from rosterkit.llm.tables import documents, stored
from rosterkit.sources.tables import read_table, staging_folder

KEY = ["key", "has_id"]
COPY = "E"


def text_filters(text: Column) -> dict[str, Column]:
    """When a text fails each filter that judges it alone: too few words, too
    few different words, too many capitals, and symbols of markup or prices."""
    words = F.array_remove(F.split(F.translate(text, ASCII_WHITESPACE, " " * len(ASCII_WHITESPACE)), " "), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)).cast("long") < 50 * F.size(words).cast("long"),
        "C": 100 * capitals.cast("long") > 2 * F.length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
    }


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with the key that filters know its rows by: ``doc_id``, or a
    hash of the text where that is null."""
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("key"),
        F.col("doc_id").isNotNull().alias("has_id"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("source", F.lit("")).alias("part"),
    )


def write_failing_ids(docs: DataFrame, filters: Mapping[str, Column], path: str) -> None:
    """Write one table of keys per filter below ``path``, in one pass over the texts."""
    names = F.array_compact(F.array(*[F.when(fails, name) for name, fails in filters.items()]))
    judged = docs.select(*KEY, F.explode(names).alias("filter"))
    judged.write.mode("append").partitionBy("filter").parquet(path)


def write_copies(docs: DataFrame, path: str) -> None:
    """Write the keys of texts that a smaller id has too, as the filter ``E``.

    Tasks combine equal texts before they are shuffled, and the ids that are
    the first of their text are taken from all ids, so no group of copies meets.
    """
    known = docs.filter("has_id").select("key", F.sha2("text", 256).alias("digest"))
    firsts = known.groupBy("digest").agg(F.min("key").alias("key")).select("key")
    copies = known.select("key").distinct().join(firsts, "key", "left_anti")
    copies.select("key", F.lit(True).alias("has_id"), F.lit(COPY).alias("filter")).write.mode("append").partitionBy(
        "filter"
    ).parquet(path)


def grouped_by_failures(docs: DataFrame, failing: DataFrame, filters: list[str]) -> DataFrame:
    """Add ``fails`` to the rows: a number with bit k set if they fail filter k."""
    rows = docs.withColumn("fails", F.lit(0))
    for k, name in enumerate(filters):
        ids = failing.filter(F.col("filter") == name).select(*KEY).distinct()
        hit = rows.join(ids, KEY, "left_semi").withColumn("fails", F.col("fails") + (1 << k))
        # Stored, since the next filter reads both sides of it twice.
        rows = stored(hit.unionByName(rows.join(ids, KEY, "left_anti")))
    return rows


def audit_orders(groups: DataFrame, filters: list[str]) -> DataFrame:
    """Every step of every order of ``filters``, from document counts by ``fails``.

    ``groups`` has ``part``, ``fails``, ``docs``, ``good`` and ``toxic``. What a
    filter does depends on which filters ran before it, not on their order, so
    each such pair is summed once and then dealt to the orders.
    """
    spark, n = groups.sparkSession, len(filters)
    bits = {name: 1 << k for k, name in enumerate(filters)}
    steps = []
    for order in permutations(filters):
        before = 0
        for step, name in enumerate(order, 1):
            steps.append(("".join(order), step, before, bits[name]))
            before |= bits[name]
    orders = spark.createDataFrame(steps, "filter_order string, step int, before int, filter int")
    pairs = [
        F.struct(
            F.lit(before).alias("before"),
            F.lit(bit).alias("filter"),
            # In how many orders exactly these filters run before this one.
            F.lit(factorial(before.bit_count()) * factorial(n - 1 - before.bit_count())).alias("often"),
        )
        for before, bit in sorted({(before, bit) for _, _, before, bit in steps})
    ]
    fails, before, own = F.col("fails"), F.col("before"), F.col("filter")
    gone, hit = fails.bitwiseAND(before) != 0, fails.bitwiseAND(own) != 0

    def total(of: str, where: Column) -> Column:
        return F.sum(F.when(where, F.col(of)).otherwise(0))

    done = (
        # Every group takes part in each of the few pairs.
        groups.select("*", F.inline(F.array(*pairs)))
        .groupBy("part", "before", "filter", "often")
        .agg(
            total("docs", ~gone & ~hit).alias("kept"),
            total("docs", ~gone & hit).alias("removed"),
            total("docs", gone & hit).alias("redundant"),
            total("docs", fails == own).alias("unique_fails"),
            total("good", ~gone & hit).alias("good_lost"),
            total("toxic", ~gone & hit).alias("toxic_lost"),
        )
    )
    shares = done.groupBy("part", "filter").agg(F.sum(F.col("removed") * F.col("often")).alias("shapley"))
    return (
        done.join(shares, ["part", "filter"])
        .join(F.broadcast(orders), ["before", "filter"])
        .select(
            "part", "filter_order", "step", "kept", "removed", "redundant",
            "unique_fails", "good_lost", "toxic_lost", "shapley",
        )
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The effect of the five filters on each ``source``, for all 120 orders.

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``. Null texts and sources count as empty. Rows of
    one id stand or fall together. Rows without an id are judged by their text
    alone, are copies of nothing and have no labels. No documents, no rows.
    """
    filters = ["A", "B", "C", "D", COPY]
    rows = keyed(docs)
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("key")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"),
        F.max((F.col("toxic") == 1).cast("int")).alias("toxic"),
    )
    with staging_folder(docs.sparkSession) as folder:
        write_failing_ids(rows, text_filters(F.col("text")), folder)
        write_copies(rows, folder)
        failing = docs.sparkSession.read.schema("key long, has_id boolean, filter string").parquet(folder)
        marked = rows.select(*KEY, "part").join(marks.withColumn("has_id", F.lit(True)), KEY, "left")
        split = grouped_by_failures(marked, failing, filters)
    groups = split.groupBy("part", "fails").agg(
        F.count(F.lit(1)).alias("docs"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")],
    )
    return audit_orders(groups, filters)


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each source of ``documents``, in every order."""
    return audit_filters(documents(spark, folder), read_table(spark, folder, "labels"))


# --- SQL of the result (DuckDB) -------------------------------------------------

_WORDS_SQL = r"regexp_extract_all(text, '[^\x20\x09-\x0D]+')"

DOCUMENT_FILTER_AUDIT_SQL = f"""
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text, coalesce(source, '') AS part FROM documents),
failures AS (
  SELECT part, quality = 1 AS good, toxic = 1 AS toxic, map {{
    'A': len({_WORDS_SQL}) < 200,
    'B': 100 * len(list_distinct({_WORDS_SQL})) < 50 * len({_WORDS_SQL}),
    'C': 100 * len(regexp_extract_all(text, '[A-Z]')) > 2 * length(text),
    'D': regexp_matches(text, '[#$%&*|]'),
    'E': doc_id > min(doc_id) OVER (PARTITION BY text)}} AS fails
  FROM texts LEFT JOIN labels USING (doc_id)
), letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS l),
orders AS (
  SELECT a.l || b.l || c.l || d.l || e.l AS filter_order
  FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.l, b.l, c.l, d.l, e.l])) = 5
), steps AS (
  SELECT part, filter_order, step, good, toxic, fails[filter_order[step]] AS hit,
    len(list_filter(map_entries(fails), lambda x: x.value)) AS failed,
    len(list_filter(map_entries(fails), lambda x: x.value AND contains(filter_order[:step - 1], x.key))) > 0 AS gone
  FROM failures, orders, (SELECT unnest([1, 2, 3, 4, 5]) AS step)
), counts AS (
  SELECT part, filter_order, CAST(step AS INTEGER) AS step,
    count(*) FILTER (NOT gone AND NOT hit) AS kept, count(*) FILTER (NOT gone AND hit) AS removed,
    count(*) FILTER (gone AND hit) AS redundant, count(*) FILTER (hit AND failed = 1) AS unique_fails,
    count(*) FILTER (NOT gone AND hit AND good) AS good_lost, count(*) FILTER (NOT gone AND hit AND toxic) AS toxic_lost
  FROM steps GROUP BY ALL
)
SELECT *, CAST(sum(removed) OVER (PARTITION BY part, filter_order[step]) AS BIGINT) AS shapley FROM counts
"""
