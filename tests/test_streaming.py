import os
import shutil
import time
from collections import Counter
from datetime import datetime, timedelta
from rosterkit.operators.cleanse import PLAYER_COLUMNS, PLAYER_KEYS, clean_table
from rosterkit.operators.lookup import enrich_players
from rosterkit.operators.reports import group_top_k, total
from rosterkit.operators.updates import utc_day
from rosterkit.sources.csv import read_csv, text_schema
from rosterkit.streaming.export import start_continent_export
from rosterkit.streaming.ingest import (
    IngestPaths,
    read_cleaned,
    read_quarantine,
    read_rejected_files,
    start_player_file_ingest,
    start_player_ingest,
)
from rosterkit.streaming.reports import (
    current_top_countries,
    current_update_counts,
    start_nationality_totals,
    start_update_counts_by_day,
    updates_too_late,
)

PLAYERS = text_schema(PLAYER_COLUMNS)

# Made-up player rows for the test, with repeats and missing values.
PLAYER_ROWS = [
    ("A", "20", "Bastan", "70", "FC X", "€1M", "€1K"),
    ("A", "20", "Bastan", "70", "FC X", "€1M", "€1K"),
    ("B", "21", "Velstan", "60", None, "€2M", "€2K"),
    (None, "22", "Bastan", "50", "FC Y", "€3M", "€3K"),
    ("C", "23", None, "40", "FC Y", "n/a", None),
    ("D", "24", "Nowhere", "30", "FC Z", "€4.5M", "€4K"),
    ("", "25", "Congo", "99", "FC Z", "€5M", "€5K"),
    ("E", "26", "Congo", "80", "FC Z", "€6M", None),
]
LOOKUP_ROWS = [("EU'", "Bastan"), ("EU'", "Velstan"), ("AF'", "Congo"), ("AS'", "Congo"), ("EU'", "Bastan")]


def land(spark, rows, schema, folder, start=0, per_file=2):
    """Write rows as one Parquet file per ``per_file`` rows, each newer than the last."""
    os.makedirs(folder, exist_ok=True)
    for i in range(0, len(rows), per_file):
        part = os.path.join(f"{folder}-written", f"chunk-{start + i:05d}")
        spark.createDataFrame(rows[i : i + per_file], schema).coalesce(1).write.parquet(part)
        (f,) = [n for n in os.listdir(part) if n.endswith(".parquet")]
        target = os.path.join(folder, f"{start + i:05d}.parquet")
        os.link(os.path.join(part, f), target)
        stamp = time.time() + start + i
        os.utime(target, (stamp, stamp))
    return folder


def stream_of(spark, schema, folder):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option(
        "pathGlobFilter", "*.parquet").parquet(folder)


def test_ingest_resumes_without_loss_or_doubles(spark, scratch):
    landing = os.path.join(scratch, "landing")
    paths = IngestPaths(os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint"))
    land(spark, PLAYER_ROWS[:4], PLAYERS, landing, per_file=1)
    q = start_player_ingest(spark, landing, PLAYERS, paths, read_options={"pathGlobFilter": "*.parquet"})
    while q.isActive and not q.recentProgress:
        time.sleep(0.1)
    q.stop()
    land(spark, PLAYER_ROWS[4:], PLAYERS, landing, start=4, per_file=1)
    start_player_ingest(spark, landing, PLAYERS, paths,
                        read_options={"pathGlobFilter": "*.parquet"}).awaitTermination()
    start_player_ingest(spark, landing, PLAYERS, paths,
                        read_options={"pathGlobFilter": "*.parquet"}).awaitTermination()
    batch = spark.createDataFrame(PLAYER_ROWS, PLAYERS)
    expected = clean_table(batch.replace("", None).filter("name is not null and nationality is not null"),
                           continent=None)
    assert Counter(map(tuple, read_cleaned(spark, paths, PLAYERS).collect())) == Counter(
        map(tuple, expected.collect()))
    reasons = sorted(r.reason for r in read_quarantine(spark, paths, PLAYERS).collect())
    assert reasons == ["missing_name", "missing_name", "missing_nationality"]


def test_files_are_read_by_their_own_header(spark, scratch):
    landing = os.path.join(scratch, "landing 100%")
    os.makedirs(landing)
    paths = IngestPaths(os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint"))

    def write(name, text):
        with open(os.path.join(landing, name), "w", encoding="utf-8") as fh:
            fh.write(text)

    # Made-up player files for the test: reordered columns, and one without a salary.
    write("a.csv", "name,age,nationality,score,club,value,salary\nAnn,20,Bastan,70,X,€1M,€1K\n,1,Bastan,1,X,€1,€1\n")
    write("b[2].csv", "salary,value,club,score,nationality,age,name\n€2K,€21,Y,71,Velstan,21,Bo\n")
    start_player_file_ingest(spark, landing, paths, files_per_batch=1).awaitTermination()
    write("c.csv", "name,age,nationality,score,club,value\nCy,22,Congo,72,Z,€3\n")
    write("d.csv", "club,name,age,nationality,score,value,salary\nW,Di,23,Congo,73,€4,\n")
    start_player_file_ingest(spark, landing, paths).awaitTermination()
    start_player_file_ingest(spark, landing, paths).awaitTermination()
    got = sorted((r.name, r.age, r.nationality, r.score, r.club, float(r.value), r.salary and float(r.salary))
                 for r in read_cleaned(spark, paths, PLAYERS).collect())
    assert got == [("ann", 20, "bastan", 70, "x", 1e6, 1e3), ("bo", 21, "velstan", 71, "y", 21.0, 2e3),
                   ("di", 23, "congo", 73, "w", 4.0, None)]
    assert [r.reason for r in read_quarantine(spark, paths, PLAYERS).collect()] == ["missing_name"]
    (bad,) = read_rejected_files(spark, paths).collect()
    assert os.path.basename(bad.source_file) == "c.csv" and bad.missing == ["salary"]


UPDATES = ("update_id long, name string, age string, nationality string, score string, club string, "
           "value string, continent string, salary string, updated_at timestamp, received_at timestamp")
T0 = datetime(2026, 6, 1)


def update(uid, name, salary, effect_days, arrive_days, continent="EU'", club="FC X"):
    return (uid, name, "20", "Bastan", "70", club, "€1M", continent, salary,
            T0 + timedelta(days=effect_days), T0 + timedelta(days=arrive_days))


# Made-up update feed for the test, in arrival order: a late older update, a
# redelivery, a null salary and a player without a club.
UPDATE_ROWS = [
    update(1, "A", "€5K", 0, 0.1),
    update(2, "A", "€9K", 3, 3.1),
    update(3, "N", None, 3, 3.2),
    update(4, "A", "€7K", 1, 6.0),
    update(4, "A", "€7K", 1, 6.0),
    update(5, "B", "€8K", 2, 6.5, club=None),
    update(6, "B", None, 7, 7.0, club=None),
    update(7, "C", "€1K", 1, 9.0),
]


def target_of(spark):
    rows = [("A", "20", "Bastan", "70", "FC X", "€1M", "EU", "€1K"),
            ("A", "20", "Bastan", "70", "FC X", "€1M", "EU", "€1K"),
            ("B", "20", "Bastan", "70", None, "€1M", "EU", "€2K"),
            ("Z", "20", "Bastan", "70", "FC X", "€1M", "EU", "€3K")]
    return spark.createDataFrame(rows, ", ".join(f"{k} string" for k in (*PLAYER_KEYS, "salary")))


def test_update_counts_by_day(spark, scratch):
    landing = os.path.join(scratch, "updates")
    out, checkpoint = os.path.join(scratch, "counts"), os.path.join(scratch, "ckpt")
    land(spark, UPDATE_ROWS, UPDATES, landing, per_file=2)
    schema = spark.createDataFrame([], UPDATES).schema
    start_update_counts_by_day(stream_of(spark, schema, landing), out, checkpoint).awaitTermination()
    got = sorted(tuple(r) for r in current_update_counts(spark, out).collect())
    exact = Counter()
    sums = {}
    for uid, *_, cont, salary, eff, _ in {r[0]: r for r in UPDATE_ROWS}.values():
        key = (eff.date(), cont.replace("'", ""))
        exact[key] += 1
        if salary:
            sums[key] = sums.get(key, 0) + float(salary.strip("€K")) * 1000
    assert got == sorted((d, c, n, sums.get((d, c))) for (d, c), n in exact.items())


def test_updates_beyond_the_allowed_lateness_are_reported(spark, scratch):
    landing = os.path.join(scratch, "updates")
    out, checkpoint = os.path.join(scratch, "counts"), os.path.join(scratch, "ckpt")
    rows = [update(1, "A", "€5K", 40, 40), update(2, "B", "€5K", 41, 41), update(3, "C", "€5K", 10, 42)]
    land(spark, rows, UPDATES, landing, per_file=1)
    schema = spark.createDataFrame([], UPDATES).schema
    query = start_update_counts_by_day(stream_of(spark, schema, landing), out, checkpoint)
    query.awaitTermination()
    assert updates_too_late(query) == 1
    assert sum(r.updates for r in current_update_counts(spark, out).collect()) == 2


def test_reports_before_the_first_row(spark, scratch):
    os.makedirs(os.path.join(scratch, "nothing"))
    assert current_top_countries(spark, os.path.join(scratch, "nothing")).count() == 0
    assert current_update_counts(spark, os.path.join(scratch, "nothing")).count() == 0


def test_top_countries_stream_equals_batch(spark, scratch):
    landing = os.path.join(scratch, "players")
    out, checkpoint = os.path.join(scratch, "totals"), os.path.join(scratch, "ckpt")
    land(spark, PLAYER_ROWS, PLAYERS, landing, per_file=3)
    lookup = spark.createDataFrame(LOOKUP_ROWS, "continent string, country string")
    start_nationality_totals(stream_of(spark, PLAYERS, landing), lookup, out, checkpoint).awaitTermination()
    batch = clean_table(enrich_players(spark.createDataFrame(PLAYER_ROWS, PLAYERS), lookup))
    expected = group_top_k(batch, "nationality", "total_value", total("value"), 3)
    assert [tuple(r) for r in current_top_countries(spark, out).collect()] == [tuple(r) for r in expected.collect()]


def test_continent_export_stream(spark, scratch):
    landing = os.path.join(scratch, "players")
    out, checkpoint = os.path.join(scratch, "export"), os.path.join(scratch, "ckpt")
    land(spark, PLAYER_ROWS, PLAYERS, landing, per_file=3)
    lookup = spark.createDataFrame(LOOKUP_ROWS, "continent string, country string")
    start_continent_export(stream_of(spark, PLAYERS, landing), lookup, out, checkpoint).awaitTermination()
    back = read_csv(spark, out, schema=text_schema([*PLAYER_COLUMNS, "continent"]), partitions=["continent"])
    expected = enrich_players(spark.createDataFrame(PLAYER_ROWS, PLAYERS), lookup)
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, expected.collect()))
    assert os.path.isdir(os.path.join(out, "_spark_metadata"))


def test_utc_day(spark):
    df = spark.createDataFrame([(datetime(2026, 6, 1, 23, 59),)], "t timestamp")
    assert df.select(utc_day("t")).first()[0].isoformat() == "2026-06-01"
