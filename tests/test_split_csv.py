"""CSV files read in parts equal those that one task reads whole."""

import random

import pytest

from rosterkit.sources import csv as c
from tests.helpers import rows_of


@pytest.fixture
def small_parts(spark):
    """Files are read in parts of 700 bytes."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def read_whole(spark, path, schema):
    """The rows as Spark's own reader gives them, one task a file."""
    settings = {**c.CSV_FORMAT, "header": "true", "multiLine": "true", "emptyValue": c.EMPTY_MARK}
    df = spark.read.options(**settings).schema(schema).csv(path)
    return df.replace(c.EMPTY_MARK, "")


@pytest.mark.parametrize("seed", range(4))
def test_random_quoted_text(spark, scratch, small_parts, seed):
    draw = random.Random(seed)
    many = [["x", "y"], ["x", '"', ",", "\n", " "], ["\n", '"', "é"], ["word ", "\n\n", '""', "\n,"]][seed]

    def value():
        long = 3000 if draw.random() < 0.02 else 12
        return draw.choice([None, "", "".join(draw.choices(many, k=draw.randint(1, long)))])

    names = ["a", "Fifa Score", "c"]
    rows = [(value(), value(), str(k)) for k in range(300)]
    df = spark.createDataFrame(rows, c.text_schema(names)).repartition(2)
    c.write_csv(df, f"{scratch}/csv", single_file=False)
    found = c.read_csv(spark, f"{scratch}/csv")
    assert found.columns == names
    assert rows_of(found) == rows_of(read_whole(spark, f"{scratch}/csv", c.text_schema(names))) == rows_of(df)


def test_partitioned_files_and_other_line_ends(spark, scratch, small_parts):
    df = spark.range(200).selectExpr("concat(id, '\n', 'x') AS v", "id % 3 AS p", "concat('\"', id) AS w")
    c.write_partitioned_csv(df, f"{scratch}/parts", "p")
    schema = c.text_schema(["v", "w"]).add("p", "integer")
    back = c.read_csv(spark, f"{scratch}/parts", schema=schema, partitions=["p"])
    assert rows_of(back) == rows_of(df.select("v", "w", "p"))
    one = c.read_partition(spark, f"{scratch}/parts", schema, "p", "1")
    assert rows_of(one) == rows_of(df.select("v", "w", "p").filter("p = 1"))
    # Lines end in \r\n, some values hold one, and some lines are blank.
    text = "\r\n\r\na,b\r\n" + "".join(f'{k},"one\r\ntwo"\r\n\r\n' for k in range(200))
    with open(f"{scratch}/dos.csv", "w", newline="") as file:
        file.write(text)
    found = c.read_csv(spark, f"{scratch}/dos.csv")
    assert found.columns == ["a", "b"]
    assert rows_of(found) == sorted((str(k), "one\r\ntwo") for k in range(200))


def test_files_without_line_breaks_are_scanned_in_parts(spark, scratch, small_parts):
    df = spark.range(500).selectExpr("CAST(id AS string) AS v", "'a, \"b\"' AS w")
    c.write_csv(df, f"{scratch}/csv")
    back = c.read_csv(spark, f"{scratch}/csv")
    assert back.rdd.getNumPartitions() > 5 and rows_of(back) == rows_of(df)


def test_files_with_their_own_headers_are_read_in_parts(spark, scratch, small_parts):
    df = spark.range(150).selectExpr("concat(id, '\n', 'x') AS v", "concat('\"', id) AS w", "'' AS u")
    for k, names in enumerate([["v", "w", "u"], ["w", "u", "v"], ["w", "u"]]):
        c.write_csv(df.select(*names), f"{scratch}/in/{k}")
    rows, rejected = c.read_csv_by_header(spark, f"{scratch}/in/*", ["v", "w"])
    assert rows_of(rows.select("v", "w")) == sorted(rows_of(df.select("v", "w")) * 2)
    assert rows.select("source_file").distinct().count() == 2
    assert [r["missing"] for r in rejected.collect()] == [["v"]]
