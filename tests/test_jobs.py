import os

import pytest

from rosterkit.plans import base, jobs
from rosterkit.sources.csv import read_csv, text_schema, write_csv
from rosterkit.sources.tables import shared_folder, staging_folder


def csv_files(path):
    return sorted(
        os.path.join(r, n) for r, _, ns in os.walk(path) for n in ns
        if n.endswith(".csv") and not n.startswith(".")
    )


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def run(spark, folder, out, reports=jobs.VALUE_REPORTS):
    return jobs.run_report_job(
        base.player_rows(spark, folder), base.country_continents(spark, folder),
        base.salary_updates(spark, folder), out, reports=reports,
    )


def staged(spark):
    """What the jobs have left in the folder of staged tables."""
    path = f"{shared_folder(spark)}/rosterkit/staging"
    return [n for n in os.listdir(path) if not n.endswith(".crc")] if os.path.exists(path) else []


def snapshot(spark, out):
    """Contents of every written output, as sorted rows."""
    found = {}
    for name, df in jobs.read_report_outputs(spark, out).items():
        found[name] = sorted(map(tuple, df.collect()), key=str)
    for r in jobs.VALUE_REPORTS:
        path = jobs.JobOutputs(out).report(r.name)
        found[r.name] = sorted(map(tuple, read_csv(spark, path).collect()), key=str)
    return found


def test_staged_tables_go_when_a_run_fails(spark):
    with pytest.raises(ValueError), staging_folder(spark) as path:
        spark.range(3).write.parquet(path)
        assert staged(spark) == [os.path.basename(path)]
        raise ValueError
    assert not staged(spark)


def test_report_job_restart_replaces_everything(spark, folder, scratch):
    clean_out = os.path.join(scratch, "clean")
    expected_rows = sorted(map(tuple, run(spark, folder, clean_out).collect()), key=str)
    expected = snapshot(spark, clean_out)

    out = os.path.join(scratch, "restarted")
    outputs = jobs.JobOutputs(out)
    # What a stopped run may leave: some outputs, stale rows, an uncommitted task folder.
    jobs.export_by_continent(base.player_rows(spark, folder), base.country_continents(spark, folder),
                             outputs.players_by_continent)
    stale = spark.createDataFrame([("stale", "x")], "name string, club string")
    write_csv(stale, outputs.merged_players, single_file=False)
    write_csv(stale, f"{outputs.merged_players}/_temporary/0/task_1")
    write_csv(stale, outputs.report("top_countries"))
    os.makedirs(f"{outputs.players_by_continent}/continent=ZZ", exist_ok=True)
    with open(f"{outputs.players_by_continent}/continent=ZZ/part-old.csv", "w") as fh:
        fh.write("name\nold\n")

    again = sorted(map(tuple, run(spark, folder, out).collect()), key=str)
    assert again == expected_rows
    assert snapshot(spark, out) == expected
    assert not os.path.exists(f"{outputs.merged_players}/_temporary")
    assert not os.path.exists(f"{outputs.players_by_continent}/continent=ZZ")
    third = sorted(map(tuple, run(spark, folder, out).collect()), key=str)
    assert third == expected_rows and snapshot(spark, out) == expected


def test_salary_reports(spark, folder, scratch):
    rows = run(spark, folder, os.path.join(scratch, "salary"), jobs.SALARY_REPORTS).collect()
    assert {r.report for r in rows} == {r.name for r in jobs.SALARY_REPORTS}


def test_ingest_player_files(spark, scratch):
    src = os.path.join(scratch, "incoming")
    os.makedirs(src)
    # Made-up player files for the test; the second orders its columns differently
    # and the third lacks the salary column.
    with open(os.path.join(src, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write("name,age,nationality,score,club,value,salary\n"
                 '" K. A ",27,Bastan,80,"FC  B","€1,200K",€3K\n'
                 ",20,Bastan,60,X,€1M,€1K\n"
                 '"",21,Bastan,61,X,€1M,€1K\n'
                 "Bo,22,,62,X,€1M,€1K\n")
    with open(os.path.join(src, "b.csv"), "w", encoding="utf-8") as fh:
        fh.write("salary,value,club,score,nationality,age,name,extra\n€2K,€5m,Y,70,Velstan,n/a,Cy,z\n")
    with open(os.path.join(src, "c.csv"), "w", encoding="utf-8") as fh:
        fh.write("name,age,nationality,score,club,value\nDi,1,Velstan,1,Z,€1\n")
    result = jobs.ingest_player_files(spark, src, os.path.join(scratch, "ingested"))
    cleaned = sorted(tuple(r) for r in result.cleaned.collect())
    assert [(r[0], r[1], r[2], r[4], str(r[5]), str(r[6])) for r in cleaned] == [
        ("cy", None, "velstan", "y", "None", "2000.00"),
        ("k.a", 27, "bastan", "fcb", "1200000.00", "3000.00"),
    ]
    reasons = sorted((r.name, r.reason) for r in result.quarantine.collect() if r.name) + sorted(
        r.reason for r in result.quarantine.collect() if not r.name
    )
    assert reasons == [("Bo", "missing_nationality"), "missing_name", "missing_name"]
    (bad,) = result.rejected_files.collect()
    assert bad.source_file.endswith("c.csv") and bad.missing == ["salary"]


def test_report_job_rerun_after_cancelled_run(spark, folder, scratch):
    import threading
    import time

    expected_rows = sorted(map(tuple, run(spark, folder, os.path.join(scratch, "clean")).collect()), key=str)
    expected = snapshot(spark, os.path.join(scratch, "clean"))

    out = os.path.join(scratch, "cancelled")
    failures = []

    def first_run():
        try:
            run(spark, folder, out)
        except Exception as exc:
            failures.append(exc)

    worker = threading.Thread(target=first_run)
    worker.start()
    # Stop the run once its first output is complete.
    while worker.is_alive() and not os.path.exists(f"{jobs.JobOutputs(out).players_by_continent}/_SUCCESS"):
        time.sleep(0.05)
    while worker.is_alive():
        spark.sparkContext.cancelAllJobs()
        time.sleep(0.05)
    worker.join()
    assert failures
    again = sorted(map(tuple, run(spark, folder, out).collect()), key=str)
    assert again == expected_rows
    assert snapshot(spark, out) == expected
