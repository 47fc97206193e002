"""Loads into a star that exists, and lookups on stored query tables."""

import pytest

from sparkwright.operators.quality import CheckFailed, check_expected
from sparkwright.plans import query_tables
from sparkwright.plans.music_increments import load_increment, read_star
from sparkwright.schemas import LISTEN_EVENTS, SONG_CATALOG
from sparkwright.session import fresh_location


def _log(spark, rows):
    """Made-up plays: (user, level, session, item, ts, song)."""
    blank = dict.fromkeys(LISTEN_EVENTS.fieldNames())
    return spark.createDataFrame([tuple((blank | dict(
        userId=u, level=level, sessionId=s, itemInSession=i, ts=ts, song=song, artist=song and "A",
        page="NextSong", firstName="F" + u, lastName="L")).values())
        for u, level, s, i, ts, song in rows], LISTEN_EVENTS)


@pytest.fixture()
def catalog(spark):
    rows = [("A1", None, None, None, "A", 1.0, 1, song, song, 0) for song in ("x", "y", "y")]
    return spark.createDataFrame(rows, SONG_CATALOG)


def test_loads_keep_and_update_what_is_there(spark, catalog):
    where = fresh_location(spark, "increments-test")
    load = lambda n, rows: {r[1]: r[2:] for r in load_increment(
        spark, _log(spark, rows), catalog, where, n)}
    first = load(1, [("1", "free", 1, 0, 10, "x"), ("1", "free", 1, 0, 10, "x"), ("2", "paid", 2, 0, 20, "y")])
    assert first == {"songplays": (0, 3, 0, 3), "users": (0, 2, 0, 2), "time": (0, 2, 0, 2),
                     "songs": (0, 2, 0, 2)}
    rows = [("1", "paid", 1, 1, 20, "x"), ("1", "free", 1, 0, 20, "y"), ("3", "free", 3, 0, 30, None)]
    second = {"songplays": (3, 3, 0, 6), "users": (2, 1, 1, 3), "time": (2, 1, 0, 3),
              "songs": (2, 2, 0, 2)}
    assert load(2, rows) == second
    assert load(2, rows) == second  # run again, it replaces itself
    assert load(3, []) == {"songplays": (6, 0, 0, 6), "users": (3, 0, 0, 3), "time": (3, 0, 0, 3),
                           "songs": (2, 2, 0, 2)}
    users = read_star(spark, where, 3)["users"].collect()
    assert {(r.userId, r.firstName, r.level) for r in users} == \
        {("1", "F1", "paid"), ("2", "F2", "paid"), ("3", "F3", "free")}


def test_a_result_that_was_not_expected_stops_the_job(spark, catalog):
    where = fresh_location(spark, "increments-check-test")
    count = "SELECT COUNT(*) AS n FROM {songplays}"
    log = _log(spark, [("1", "free", 1, 0, 10, "x")])
    load_increment(spark, log, catalog, where, 1, [(count, [(1,)])])
    with pytest.raises(CheckFailed, match=r"returned \[\(1,\)\] and lacked \[\(2,\)\]"):
        load_increment(spark, log, catalog, where, 1, [(count, [(2,)])])
    check_expected(spark, [("SELECT 1 AS a UNION ALL SELECT 1", [(1,), (1,)])])


def test_lookups_read_one_bucket(spark):
    log = _log(spark, [("42", "free", 1, 4, 10, "x"), ("42", "free", 1, 5, 20, "y"),
                       ("7", "free", 2, 0, 30, "x"), ("8", "free", 3, 0, 30, "X")])
    names = query_tables.save_query_tables(log, fresh_location(spark, "lookup-test"))
    got = query_tables.session_lookups(spark, names, 1, 4, 42)
    assert sorted((r.lookup, r.user_id, r.item_in_session, r.song) for r in got.collect()
                  if r.user_id) == [("session_playlist", 42, 4, "x"), ("session_playlist", 42, 5, "y"),
                                    ("song_listeners", 7, None, "x"), ("song_listeners", 42, None, "x")]
    # Spark names the buckets it selects only where it also keeps them apart.
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    try:
        plan = query_tables.session_lookups(spark, names, 1, 4, 42)._jdf.queryExecution().toString()
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    assert plan.count("SelectedBucketsCount: 1 out of 8") == 3
    assert query_tables.session_lookups(spark, names, 9, 9, 9).count() == 0
    assert query_tables.bucket_count(10) == 8 and query_tables.bucket_count(10**9) == 1000
