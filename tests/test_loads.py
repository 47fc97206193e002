"""Upserts, publishing, monthly backfill and streaming loads."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from sparkwright.plans import trips as K
from sparkwright.session import fresh_location, table_name

ALBUMS = "year int, artist string, album string, city string"


TRIPS = ("trip_id long, start_time timestamp, end_time timestamp, bikeid int, "
         "tripduration decimal(16,2), from_station_id long, from_station_name string, "
         "to_station_id long, to_station_name string, usertype string, gender string, "
         "birthyear int")


def _trip(i, month):
    t = dt.datetime(2026, month, 10)
    return (i, t, t, 1, None, 1, "a", 2, "b", None, None, None)


def test_backfill_replaces_only_loaded_months_and_redoes_failures(spark):
    out = fresh_location(spark, "backfill-test")
    trips = spark.createDataFrame([_trip(1, 1), _trip(2, 2), _trip(3, 2)], TRIPS)
    load = lambda ms: K.trips_in_months(trips, ms)
    with pytest.raises(K.EmptyMonth):
        K.backfill_months(spark, load, [(2026, 1), (2026, 2), (2026, 3)], f"{out}/t", f"{out}/l")
    assert spark.read.parquet(f"{out}/t").count() == 3
    # A restart tries only the month that failed.
    with pytest.raises(K.EmptyMonth):
        K.backfill_months(spark, load, [(2026, 1), (2026, 2), (2026, 3)], f"{out}/t", f"{out}/l")
    fixed = spark.createDataFrame([_trip(4, 3)], TRIPS)
    loaded = K.backfill_months(spark, lambda ms: K.trips_in_months(fixed, ms),
                               [(2026, 1), (2026, 2), (2026, 3)], f"{out}/t", f"{out}/l")
    assert loaded == [(2026, 3)]
    assert sorted(r.trip_id for r in spark.read.parquet(f"{out}/t").collect()) == [1, 2, 3, 4]


def test_incremental_load_rerun_adds_nothing(spark, sf001):
    from sparkwright import schemas
    from sparkwright.sources.tables import read_table
    from sparkwright.streaming.incremental import incremental_play_load
    out = fresh_location(spark, "stream-test")
    catalog = read_table(spark, sf001, "song_catalog", schemas.SONG_CATALOG)
    args = (spark, sf001, catalog, f"{out}/sink", f"{out}/cp")
    incremental_play_load(*args, file_pattern="listen_events.parquet")
    first = spark.read.parquet(f"{out}/sink").count()
    incremental_play_load(*args, file_pattern="listen_events.parquet")
    assert spark.read.parquet(f"{out}/sink").count() == first > 0


def test_stream_restart_resumes_without_loss_or_repeats(spark, sf001):
    from sparkwright import schemas
    from sparkwright.sources.tables import read_table
    from sparkwright.streaming.incremental import incremental_play_load, matched_plays
    out = fresh_location(spark, "stream-restart")
    log = read_table(spark, sf001, "listen_events", schemas.LISTEN_EVENTS)
    catalog = read_table(spark, sf001, "song_catalog", schemas.SONG_CATALOG)
    parts = log.withColumn("_p", F.pmod(F.xxhash64("sessionId", "itemInSession", "ts"), F.lit(4)))
    for p in range(2):
        parts.filter(F.col("_p") == p).drop("_p").write.parquet(f"{out}/inbox/batch{p}")
    args = dict(spark=spark, catalog=catalog, sink=f"{out}/sink", checkpoint=f"{out}/cp",
                max_files_per_trigger=1)
    incremental_play_load(source=f"{out}/inbox/*", **args)
    for p in range(2, 4):
        parts.filter(F.col("_p") == p).drop("_p").write.parquet(f"{out}/inbox/batch{p}")
    incremental_play_load(source=f"{out}/inbox/*", **args)
    incremental_play_load(source=f"{out}/inbox/*", **args)
    got = spark.read.parquet(f"{out}/sink")
    want = matched_plays(log, catalog)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_backfill_order_and_reloads_do_not_change_the_table(spark):
    trips = spark.createDataFrame([_trip(1, 1), _trip(2, 2), _trip(3, 2), _trip(4, 3)], TRIPS)
    load = lambda ms: K.trips_in_months(trips, ms)
    months = [(2026, 1), (2026, 2), (2026, 3)]
    a = fresh_location(spark, "backfill-all")
    K.backfill_months(spark, load, months, f"{a}/t", f"{a}/l")
    b = fresh_location(spark, "backfill-one-by-one")
    for ym in reversed(months):
        K.backfill_months(spark, load, [ym], f"{b}/t", f"{b}/l2-{ym[1]}")
    # Reloading February (a fresh ledger, as a forced rerun) replaces only it.
    K.backfill_months(spark, load, [(2026, 2)], f"{b}/t", f"{b}/l-again")
    cols = ["trip_id", "year", "month"]
    rows = lambda p: sorted(tuple(r) for r in spark.read.parquet(p).select(cols).collect())
    assert rows(f"{a}/t") == rows(f"{b}/t") == [(1, 2026, 1), (2, 2026, 2), (3, 2026, 2), (4, 2026, 3)]


def test_merge_moves_a_trip_to_its_new_month(spark):
    location = fresh_location(spark, "trip-moves")
    merge = lambda rows: K.merge_trips(spark.createDataFrame(rows, TRIPS), table_name(location), location)
    merge([_trip(1, 1), _trip(2, 2), _trip(3, 3)])
    rows = merge([_trip(1, 2)]).collect()
    assert sorted((r.trip_id, r.start_time.month) for r in rows) == [(1, 2), (2, 2), (3, 3)]


def test_a_month_that_is_loaded_again_without_rows_fails(spark):
    out = fresh_location(spark, "backfill-emptied")
    trips = spark.createDataFrame([_trip(1, 1), _trip(2, 2)], TRIPS)
    months = [(2026, 1), (2026, 2)]
    run = lambda rows: K.backfill_months(spark, lambda ms: K.trips_in_months(rows, ms), months,
                                         f"{out}/t", f"{out}/l")
    assert run(trips) == months
    with pytest.raises(K.EmptyMonth, match="2026-02"):
        run(trips.where("trip_id = 1"))


def test_backfill_reloads_a_corrected_month(spark):
    out = fresh_location(spark, "backfill-corrected")
    for ids in ([1, 2], [2, 5]):
        trips = spark.createDataFrame([_trip(i, 1) for i in ids], TRIPS)
        K.backfill_months(spark, lambda ms, t=trips: K.trips_in_months(t, ms), [(2026, 1)],
                          f"{out}/t", f"{out}/l")
        assert sorted(r.trip_id for r in spark.read.parquet(f"{out}/t").collect()) == ids


def test_incremental_load_reads_a_file_and_a_folder_alike(spark, sf001):
    from sparkwright.catalog import music
    root = fresh_location(spark, "folder-tables")
    for name in ("listen_events", "song_catalog"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(
            f"{root}/{name}.parquet")
    one, parts = (music.listen_incremental_load(spark, r) for r in (sf001, root))
    assert one.count() > 0 and one.exceptAll(parts).count() == parts.exceptAll(one).count() == 0
