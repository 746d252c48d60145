from rosterkit.operators import lookup as lk

PLAYERS = "name string, nationality string"
LOOKUP = "continent string, country string"

# Made-up rows for the test.
PLAYER_ROWS = [("a", "Bastan"), ("b", "Bastan"), ("c", "Congo"), ("d", None), ("e", "bastan"),
               ("f", "Bastan "), ("a", "Bastan")]
LOOKUP_ROWS = [("EU'", "Bastan"), ("AF'", "Congo"), ("AF'", "Congo"), ("AS'", "Congo"),
               ("EU'", "Bastan "), ("OC'", "Nowhere")]


def brute_left_join(players, lookup):
    out = []
    for p in players:
        hits = [c for c, k in lookup if p[1] is not None and k == p[1]]
        out += [p + (c,) for c in hits] or [p + (None,)]
    return sorted(out, key=str)


def test_lookup_join_matches_brute_force(spark):
    for broadcast_rows in (1000, 0):
        got = lk.lookup_join(
            spark.createDataFrame(PLAYER_ROWS, PLAYERS), spark.createDataFrame(LOOKUP_ROWS, LOOKUP),
            "nationality", "country", broadcast_rows=broadcast_rows,
        )
        assert got.columns == ["name", "nationality", "continent"]
        assert sorted(map(tuple, got.collect()), key=str) == brute_left_join(PLAYER_ROWS, LOOKUP_ROWS)


def test_enrich_dedupes_lookup(spark):
    got = lk.enrich_players(
        spark.createDataFrame(PLAYER_ROWS, PLAYERS), spark.createDataFrame(LOOKUP_ROWS, LOOKUP)
    )
    deduped = sorted({(c.replace("'", ""), k) for c, k in LOOKUP_ROWS})
    assert sorted(map(tuple, got.collect()), key=str) == brute_left_join(PLAYER_ROWS, deduped)


def test_lookup_is_broadcast(spark):
    joined = lk.enrich_players(
        spark.createDataFrame(PLAYER_ROWS, PLAYERS), spark.createDataFrame(LOOKUP_ROWS, LOOKUP)
    )
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_deduplicated_lookup_keeps_rows_without_repeats(spark):
    unique = [("EU'", "Bastan"), ("AF'", "Congo")]
    players = spark.createDataFrame(PLAYER_ROWS, PLAYERS)
    got = lk.enrich_players(players, spark.createDataFrame(unique + unique, LOOKUP))
    assert got.count() == players.count()


def test_unmatched_values(spark):
    got = lk.unmatched_values(
        spark.createDataFrame(PLAYER_ROWS, PLAYERS), spark.createDataFrame(LOOKUP_ROWS, LOOKUP),
        "nationality", "country",
    )
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(None, 1), ("bastan", 1)], key=str
    )


def test_repeated_keys(spark):
    got = lk.repeated_keys(spark.createDataFrame(LOOKUP_ROWS, LOOKUP))
    assert [tuple(r) for r in got.collect()] == [("Congo", 3, 2)]


def test_broadcast_check_bounds_rows_and_bytes(spark):
    from rosterkit.operators.joins import fits_broadcast

    small = spark.range(100).selectExpr("repeat('x', 10) AS s", "1 AS n")
    assert fits_broadcast(small, 100) and not fits_broadcast(small, 99)
    assert fits_broadcast(small, 1000, max_bytes=1800) and not fits_broadcast(small, 1000, max_bytes=1700)
    assert not fits_broadcast(small, 0)


def test_broadcast_check_of_a_large_table_runs_no_job(spark):
    from rosterkit.operators.joins import fits_broadcast

    spark.sparkContext.setJobGroup("size-check", "size check")
    assert not fits_broadcast(spark.range(10**12))
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("size-check")
    spark.sparkContext.setJobGroup("other", "other")
