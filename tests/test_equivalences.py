"""One question answered two ways must give one answer, ids must be dense or
unique as promised, and plans must have the intended shape."""

import datetime as dt

from pyspark.sql import functions as F

from sparkwright import schemas
from sparkwright.catalog import music as music_jobs
from sparkwright.catalog import rental as rental_jobs
from sparkwright.plans import music, rental
from sparkwright.session import fresh_location
from sparkwright.sources.tables import read_table

LOAD_DATE = dt.date(2026, 7, 1)


def _rental_tables(spark, root):
    names = ["payment", "rental", "inventory", "film", "renter", "store_staff"]
    return {n: read_table(spark, root, n) for n in names}


def _bag(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_star_and_normalised_revenue_agree(spark, sf001):
    t = _rental_tables(spark, sf001)
    s = rental.star_frames(t["payment"], t["rental"], t["inventory"], t["film"], t["renter"],
                           t["store_staff"], LOAD_DATE)
    star = rental.film_city_month_revenue_star(s["fact"], s["dim_movie"], s["dim_customer"])
    normalised = rental.film_city_month_revenue(t["payment"], t["rental"], t["inventory"],
                                                t["film"], t["renter"])
    assert _bag(star) == _bag(normalised)


def test_cube_equals_union_of_groupings(spark, sf001):
    t = _rental_tables(spark, sf001)
    s = rental.star_frames(t["payment"], t["rental"], t["inventory"], t["film"], t["renter"],
                           t["store_staff"], LOAD_DATE)
    star = rental.revenue_star(s["fact"], s["dim_movie"], s["dim_customer"], s["dim_store"])
    assert _bag(rental.revenue_cube(star)) == _bag(rental.revenue_union_of_groupings(star))
    assert "Expand" in _plan(rental.revenue_cube(star))


def test_rental_star_keys_dense_and_written(spark, sf001):
    fact = rental_jobs.rental_star_build(spark, sf001)
    keys = sorted(r.sales_key for r in fact.select("sales_key").collect())
    assert keys == list(range(1, len(keys) + 1))
    t = _rental_tables(spark, sf001)
    assert fact.count() == rental.payment_items(t["payment"], t["rental"], t["inventory"]).count()


def test_lake_ids_unique_and_rows_match_plays(spark, sf001):
    fact = music_jobs.lake_music_star(spark, sf001)
    assert fact.select("songplay_id").distinct().count() == fact.count() > 0
    log = read_table(spark, sf001, "listen_events", schemas.LISTEN_EVENTS)
    cat = read_table(spark, sf001, "song_catalog", schemas.SONG_CATALOG)
    cols = [c for c in fact.columns if c != "songplay_id"]
    assert _bag(fact.select(cols)) == _bag(music.fact_plays_matched(log, cat).select(cols))


def test_warehouse_ids_dense_from_zero(spark, sf001):
    fact = music_jobs.warehouse_music_load(spark, sf001)
    ids = sorted(r.songplay_id for r in fact.select("songplay_id").collect())
    assert ids == list(range(len(ids)))
    cols = [c for c in fact.columns if c != "songplay_id"]
    assert fact.select(cols).distinct().count() == fact.count()


def test_co_located_join_has_no_exchange(spark, sf001):
    from sparkwright.plans import ssb
    lineorder = spark.createDataFrame([(i, i % 7, i * 10) for i in range(200)],
                                      "lo_orderkey long, lo_partkey long, lo_orderdate int")
    part = spark.createDataFrame([(k, f"B{k}") for k in range(7)], "p_partkey long, p_brand1 string")
    out = fresh_location(spark, "colocation")
    db = "coloc_" + out.rsplit("-", 1)[-1]
    names = ssb.write_distributed({"lineorder": lineorder, "part": part}, db, out, 4)
    t = ssb.read_distributed(spark, names)
    prev = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = t["lineorder"].join(t["part"], F.col("lo_partkey") == F.col("p_partkey"))
        plan = _plan(joined)
        assert "SortMergeJoin" in plan and "Exchange" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", prev)


def test_month_partitions_are_pruned(spark, sf001):
    payment = read_table(spark, sf001, "payment")
    routed = rental.payment_month_partitions(payment, dt.date(2026, 1, 1), dt.date(2026, 7, 1))
    out = fresh_location(spark, "pruning")
    rental.write_month_partitions(routed, f"{out}/a", f"{out}/r")
    table = spark.read.parquet(f"{out}/a").filter(F.col("partition_month") == dt.date(2026, 3, 1))
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(partition_month" in plan
    assert table.count() == routed.filter(F.col("partition_month") == dt.date(2026, 3, 1)).count()


def test_native_jobs_run_no_python(spark, sf001):
    for job in (music_jobs.running_play_count, music_jobs.catalogue_match_audit,
                rental_jobs.revenue_cube, rental_jobs.customer_balance):
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_reach_the_scan(spark, sf001):
    plan = _plan(music_jobs.top_artists(spark, sf001))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)" in plan
    assert "ReadSchema: struct<artist:string,page:string>" in plan
