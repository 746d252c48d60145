"""Filtering URLs by rules and by learned path templates.

Each host's paths form a tree of templates such as ``/en/*``: a segment that
many pages of the host share stays, any other becomes a wildcard. Sibling
templates whose labelled pages do not differ statistically are merged. A
template whose smoothed share of good pages is too low is rejected, and with
it every page that fits it, labelled or not.

Everything is made of Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterkit.sources.tables import read_table

# A segment is kept when this share of its host's pages, and so many, have it.
COMMON_SHARE, COMMON_PAGES = 0.02, 20
# Siblings within so many standard errors of each other count as alike.
ALIKE = 2.0
# Labelled pages that the host's own rate counts as, and the least good share.
PRIOR_PAGES, LEAST_GOOD = 10.0, 0.5

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULES = (
    ("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER), F.regexp_extract(url, parts, 2)


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, else null.

    A rule ``host/path`` fits the host and its subdomains where the path
    starts with the rule's.
    """
    name = verdict = F.lit(None).cast("string")
    for rule, says in sorted(rules, key=lambda r: len(r[0])):
        rule_host, _, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith("/" + rest)
        name, verdict = F.when(fits, rule).otherwise(name), F.when(fits, says).otherwise(verdict)
    return name, verdict


def with_templates(pages: DataFrame) -> DataFrame:
    """Add ``template`` to rows with ``host`` and ``path``.

    A template has as many segments as the path. At most ``1 / COMMON_SHARE``
    segments per depth of a host are kept, so their list per host is short.
    """
    segments = F.split(F.col("path"), "/")
    counts = (
        pages.select("host", F.posexplode(segments).alias("depth", "segment"))
        .groupBy("host", "depth", "segment")
        .agg(F.count(F.lit(1)).alias("pages"))
        .filter(F.col("pages") >= COMMON_PAGES)
    )
    sizes = pages.groupBy("host").agg(F.count(F.lit(1)).alias("all_pages"))
    common = (
        counts.join(sizes, "host")
        .filter(F.col("pages") >= COMMON_SHARE * F.col("all_pages"))
        .groupBy("host")
        .agg(F.collect_list(F.concat_ws("/", "depth", "segment")).alias("common"))
    )
    kept = F.transform(
        segments,
        lambda s, i: F.when(
            (s == "") | F.array_contains("common", F.concat_ws("/", i, s)), s
        ).otherwise("*"),
    )
    return (
        pages.join(common, "host", "left")
        .withColumn("common", F.coalesce("common", F.array().cast("array<string>")))
        .withColumn("template", F.array_join(kept, "/"))
        .drop("common")
    )


def rejected_templates(pages: DataFrame, least_good: float = LEAST_GOOD) -> DataFrame:
    """``host`` and ``template`` of the templates with too few good pages.

    ``pages`` has ``host``, ``template`` and ``good`` (true, false, or null
    for pages without a label).
    """
    good = F.col("good").cast("int")
    leaves = pages.groupBy("host", "template").agg(
        F.count(good).cast("double").alias("n"), F.coalesce(F.sum(good), F.lit(0)).cast("double").alias("g")
    )
    parent = F.regexp_extract("template", r"(?s)^(.*)/", 1)
    # Windows over templates: a host has few, however many pages it has.
    siblings, host = Window.partitionBy("host", "parent"), Window.partitionBy("host")
    rated = (
        leaves.withColumn("parent", parent)
        .withColumn("near_n", F.sum("n").over(siblings))
        .withColumn("near_rate", F.sum("g").over(siblings) / F.greatest("near_n", F.lit(1.0)))
        .withColumn(
            "host_rate",
            (F.sum("g").over(host) + PRIOR_PAGES) / (F.sum("n").over(host) + PRIOR_PAGES),
        )
    )
    error = F.sqrt(F.col("near_rate") * (1 - F.col("near_rate")) / F.greatest("n", F.lit(1.0)))
    apart = F.abs(F.col("g") - F.col("n") * F.col("near_rate")) > ALIKE * error * F.col("n")
    n = F.when(apart, F.col("n")).otherwise(F.col("near_n"))
    g = F.when(apart, F.col("g")).otherwise(F.col("near_n") * F.col("near_rate"))
    purity = (g + PRIOR_PAGES * F.col("host_rate")) / (n + PRIOR_PAGES)
    return rated.filter(purity < least_good).select("host", "template")


def filter_urls(
    pages: DataFrame, labels: DataFrame, rules: Sequence[tuple[str, str]] = RULES
) -> DataFrame:
    """Judge ``page_id``, ``url`` by rules first and learned templates otherwise.

    ``labels`` has ``page_id`` (unique) and ``good`` for some pages. Returns
    ``page_id``, ``host``, ``path``, ``template``, ``rule`` and ``verdict``
    (``allow`` or ``block``) for every row, repeats included. A URL that is
    null or has no ``://`` has an empty host and path like all such URLs.
    """
    host, path = host_and_path(F.col("url"))
    parsed = with_templates(pages.select("page_id", host.alias("host"), path.alias("path")))
    rejected = rejected_templates(parsed.join(labels.select("page_id", "good"), "page_id", "left"))
    name, verdict = rule_for(F.col("host"), F.col("path"), rules)
    return parsed.join(rejected.withColumn("rejected", F.lit("block")), ["host", "template"], "left").select(
        "page_id", "host", "path", "template", name.alias("rule"),
        F.coalesce(verdict, F.col("rejected"), F.lit("allow")).alias("verdict"),
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every row of ``pages``, learning from the labels of their documents.

    A page's path ends in the number of the document that was taken from it; a
    document is good when its quality is 1 and it is not toxic.
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    number = F.regexp_extract(host_and_path(F.col("url"))[1], r"([0-9]{1,18})[^0-9/]*/?$", 1)
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    labels = read_table(spark, folder, "labels").select("doc_id", good.alias("good"))
    labelled = (
        pages.withColumn("doc_id", number.try_cast("long"))
        .join(labels, "doc_id")
        .groupBy("page_id")
        .agg(F.min("good").alias("good"))
    )
    return filter_urls(pages, labelled).select("page_id", "host", "path", "rule", "verdict", "template")
