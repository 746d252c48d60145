"""A stream's compacted results read the same whenever they are compacted."""

import pytest
from rosterkit.streaming.reports import current_update_counts, start_update_counts_by_day, update_counts
from rosterkit.streaming.results import StreamResults
from tests.helpers import rows_of
from tests.test_streaming import UPDATE_ROWS, UPDATES, land, stream_of

# Made-up running totals: what each batch of a stream changed.
CHANGES = [[("a", 1), (None, 1)], [("a", 2)], [], [("b", 5)], [("a", 3), ("b", 6)], [(None, None)], [("c", 1)]]
FINAL = [("a", 3), ("b", 6), ("c", 1), (None, None)]


def totals(spark, root, compact_after):
    return StreamResults(spark, root, ["k"], "k string, total long", compact_after)


def after(number):
    """The current result once the first ``number`` batches are stored."""
    current = {k: t for batch in CHANGES[:number] for k, t in batch}
    return sorted(current.items(), key=lambda r: (r[0] is None, r[0]))


@pytest.mark.parametrize("compact_after", [1, 3, 100])
def test_every_batch_counts_once(spark, scratch, compact_after):
    results = totals(spark, scratch, compact_after)
    assert results.read().count() == 0
    for number, rows in enumerate(CHANGES):
        changed = spark.createDataFrame(rows, "k string, total long")
        begun = results.read()
        results.write(changed, number)
        # A batch is repeated when a stream was stopped before it noted its end.
        totals(spark, scratch, compact_after).write(changed, number)
        assert rows_of(results.read()) == after(number + 1)
        assert rows_of(begun) == after(number)
        assert len(results.read().inputFiles()) <= compact_after + 8
    assert after(len(CHANGES)) == FINAL


def test_compacted_batches_are_removed(spark, scratch):
    results = totals(spark, scratch, 2)
    for number, rows in enumerate(CHANGES):
        results.write(spark.createDataFrame(rows, "k string, total long"), number)
    # Only what the last compaction replaced is still there: a base and two batches.
    assert len(results.store.unused()) == 3
    folders = {path.split("/")[-2] for path in results.read().inputFiles()}
    assert folders <= results.store.state().named()


def test_running_stream_is_compacted(spark, scratch):
    landing = land(spark, UPDATE_ROWS, UPDATES, f"{scratch}/updates", per_file=1)
    schema = spark.createDataFrame([], UPDATES).schema
    plain, results = f"{scratch}/plain", update_counts(spark, f"{scratch}/results", compact_after=2)
    for name, changes in (("a", plain), ("b", results)):
        start_update_counts_by_day(stream_of(spark, schema, landing), changes, f"{scratch}/{name}").awaitTermination()
    assert results.store.state().parts["base"]
    assert rows_of(current_update_counts(spark, results)) == rows_of(current_update_counts(spark, plain))
