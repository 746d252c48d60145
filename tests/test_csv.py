import os

import pytest
from pyspark.sql import functions as F

from rosterkit.sources import csv as c

# Made-up rows for the test: padded text, quotes, commas, apostrophes, accents, line breaks.
ROWS = [
    (" K. Alpha ", "EU'"),
    ('Say "hi", ok', "NA'"),
    ("D'Or, Côte", None),
    ("", "AS'"),
    (None, ""),
    ("two\nlines", "EU'"),
    ("back\\slash\\", "OC'"),
]
SCHEMA = "name string, continent string"


def files(path, suffix=".csv"):
    out = []
    for root, _, names in os.walk(path):
        out += [os.path.join(root, n) for n in names if n.endswith(suffix) and not n.startswith(".")]
    return sorted(out)


def test_single_file_round_trip_and_overwrite(spark, scratch):
    out = os.path.join(scratch, "single")
    c.write_csv(spark.createDataFrame([("old", "x")] * 3, SCHEMA).repartition(3), out, single_file=False)
    c.write_csv(spark.createDataFrame(ROWS, SCHEMA).repartition(4), out)
    assert len(files(out)) == 1
    with open(files(out)[0], encoding="utf-8") as fh:
        assert fh.readline().strip() == "name,continent"
    back = c.read_csv(spark, out, schema=c.text_schema(["name", "continent"]))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(ROWS, key=str)


def test_empty_input_writes_header_only(spark, scratch):
    out = os.path.join(scratch, "empty")
    c.write_csv(spark.createDataFrame([], SCHEMA), out)
    (only,) = files(out)
    with open(only, encoding="utf-8") as fh:
        assert fh.read().strip() == "name,continent"


def test_ordered_single_file(spark, scratch):
    out = os.path.join(scratch, "ordered")
    df = spark.createDataFrame([(i, str(i)) for i in range(50)], "rank int, key string").repartition(5)
    c.write_csv(df, out, order_by=["rank"])
    with open(files(out)[0], encoding="utf-8") as fh:
        assert [line.split(",")[0] for line in fh.read().split()[1:]] == [str(i) for i in range(50)]


WIDE = [(n, "club", k) for n, k in ROWS] + [(None, None, None)]
WIDE_SCHEMA = "name string, club string, continent string"


def test_partitioned_layout_and_round_trip(spark, scratch):
    out = os.path.join(scratch, "parts")
    c.write_partitioned_csv(spark.createDataFrame([("stale", "x", "XX'")], WIDE_SCHEMA), out, "continent")
    c.write_partitioned_csv(spark.createDataFrame(WIDE, WIDE_SCHEMA), out, "continent")
    folders = sorted(n for n in os.listdir(out) if not n.startswith(("_", ".")))
    assert folders == ["continent=AS%27", "continent=EU%27", "continent=NA%27",
                       "continent=OC%27", "continent=__HIVE_DEFAULT_PARTITION__"]
    for f in files(out):
        with open(f, encoding="utf-8") as fh:
            assert fh.readline().strip() == "name,club"
    back = c.read_csv(spark, out, schema=c.text_schema(["name", "club", "continent"]))
    expected = [(n, cl, k if k else None) for n, cl, k in WIDE]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(expected, key=str)


def test_few_values_are_written_without_moving_rows(spark, scratch):
    out = os.path.join(scratch, "parts")
    rows = spark.range(60, numPartitions=3).selectExpr("string(id) AS name", "string(id % 2) AS side")
    c.write_partitioned_csv(rows, out, "side", few_values=True)
    # Each of the three partitions writes its own file for either value.
    assert len(list(files(out))) == 6
    back = c.read_csv(spark, out, schema=c.text_schema(["name", "side"]), partitions=["side"])
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))


def test_partition_read_prunes(spark, scratch):
    out = os.path.join(scratch, "parts")
    c.write_partitioned_csv(spark.createDataFrame(ROWS, SCHEMA), out, "continent")
    df = c.read_partition(spark, out, c.text_schema(["name", "continent"]), "continent", "EU'")
    assert sorted(r.name for r in df.collect()) == [" K. Alpha ", "two\nlines"]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(continent" in plan and "PushedFilters: []" in plan
    # A broken compressed file in another folder fails any query that opens it.
    with open(os.path.join(out, "continent=AS%27", "part-broken.csv.gz"), "wb") as fh:
        fh.write(b"not gzip at all")
    assert sorted(r.name for r in df.collect()) == [" K. Alpha ", "two\nlines"]
    with pytest.raises(Exception):
        c.read_csv(spark, out, schema=c.text_schema(["name", "continent"])).collect()
    assert c.read_partition(spark, out, c.text_schema(["name", "continent"]), "continent", "ZZ").count() == 0


def test_headerless_lookup(spark, scratch):
    path = os.path.join(scratch, "lookup.csv")
    with open(path, "w", encoding="utf-8") as fh:
        # Made-up lookup lines for the test.
        fh.write('\nEU\',Bastan\nNA\',"Olquastan, Federated States of"\nAF\',Côte d\'Ivo \nNA,NA\n')
    raw = c.read_csv_headerless(spark, path)
    assert raw.columns == ["_c0", "_c1"]
    assert [f.dataType.simpleString() for f in raw.schema.fields] == ["string", "string"]
    named = c.read_csv_headerless(spark, path, names=["continent", "country"])
    assert [tuple(r) for r in named.collect()] == [
        ("EU'", "Bastan"), ("NA'", "Olquastan, Federated States of"), ("AF'", "Côte d'Ivo "), ("NA", "NA")
    ]
    with pytest.raises(ValueError):
        c.read_csv_headerless(spark, path, names=["only_one"])


def test_read_by_header(spark, scratch):
    root = os.path.join(scratch, "by_header")
    os.makedirs(root)
    # Made-up files for the test: one reordered header, one lacking a column.
    with open(os.path.join(root, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write('name,club\n" Ann ",FC A\n,FC B\n')
    with open(os.path.join(root, "b.csv"), "w", encoding="utf-8") as fh:
        fh.write('extra,club,name\n1,FC C,Cy\n2,"FC, D",Di\n')
    with open(os.path.join(root, "c.csv"), "w", encoding="utf-8") as fh:
        fh.write("name,team\nEd,FC E\n")
    rows, rejected = c.read_csv_by_header(spark, root, ["name", "club"])
    got = sorted(((r.name, r.club, os.path.basename(r.source_file)) for r in rows.collect()), key=str)
    assert got == sorted([(" Ann ", "FC A", "a.csv"), (None, "FC B", "a.csv"),
                          ("Cy", "FC C", "b.csv"), ("Di", "FC, D", "b.csv")], key=str)
    (bad,) = rejected.collect()
    assert os.path.basename(bad.source_file) == "c.csv" and bad.missing == ["club"]


def test_read_by_header_of_odd_files(spark, scratch):
    root = os.path.join(scratch, "with space", "pct%27x")
    os.makedirs(root)
    # Made-up files for the test: a pattern in a name, a blank first line, an empty file.
    for name, text in [("a[1].csv", "name,club\nAnn,X\n"), ("b.csv", "\nclub,name\nY,Bo\n"),
                       ("c.csv", "name,club\nCy,Z\n"), ("empty.csv", ""), ("blank.csv", "\n\n")]:
        with open(os.path.join(root, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    rows, rejected = c.read_csv_by_header(spark, root, ["name", "club"])
    assert sorted((r.name, r.club) for r in rows.collect()) == [("Ann", "X"), ("Bo", "Y"), ("Cy", "Z")]
    assert sorted((os.path.basename(r.source_file), r.missing) for r in rejected.collect()) == [
        ("blank.csv", ["name", "club"]), ("empty.csv", ["name", "club"])]
    one, _ = c.read_csv_by_header(spark, c.literal_path(os.path.join(root, "a[1].csv")), ["club"])
    assert [r.club for r in one.collect()] == ["X"]


def test_text_schema():
    assert c.text_schema(["a", "b"]).simpleString() == "struct<a:string,b:string>"


def test_write_keeps_spaces(spark, scratch):
    out = os.path.join(scratch, "spaces")
    c.write_csv(spark.createDataFrame([("  x  ",)], "v string"), out)
    with open(files(out)[0], encoding="utf-8") as fh:
        assert fh.read().splitlines()[1] == "  x  "
    assert c.read_csv(spark, out).select(F.length("v")).first()[0] == 5
