"""Key changes, films with defaults, files with other columns and SQL functions
with parameters, on small rows that the tests make up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparkwright import schemas
from sparkwright.catalog import rental as jobs
from sparkwright.operators.key_changes import CircularChange, change_keys, follow_changes
from sparkwright.plans import rental as R
from sparkwright.session import fresh_location, table_name
from sparkwright.sources import file_schemas
from sparkwright.sources.tables import read_table


def _changes(spark, pairs):
    return spark.createDataFrame(pairs, "old long, new long")


def test_chains_of_changes_are_followed_to_their_ends(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 40), (7, 8)]
    assert {r.old: r.new for r in follow_changes(_changes(spark, chain)).collect()} == \
        {**{i: 40 for i in range(40)}, 100: 40}
    assert follow_changes(_changes(spark, [])).count() == 0
    for circle in ([(1, 2), (2, 3), (3, 1)], [(5, 5)], [(0, 1), (1, 2), (2, 1)]):
        with pytest.raises(CircularChange):
            follow_changes(_changes(spark, circle))
    with pytest.raises(ValueError, match="two different"):
        follow_changes(_changes(spark, [(1, 2), (1, 3)]))


def test_a_parent_with_rows_in_any_child_is_not_deleted(spark):
    parent = spark.createDataFrame([(i,) for i in range(1, 7)], "id long")
    one = spark.createDataFrame([("a", 1), ("b", 2), ("c", 99), ("d", None)], "x string, pid long")
    other = spark.createDataFrame([("e", 5)], "y string, parent long")
    verdicts, changed = change_keys(parent, "id", {"ones": (one, "pid"), "others": (other, "parent")},
                                    _changes(spark, [(1, 2), (2, 3)]),
                                    spark.createDataFrame([(3,), (4,), (5,), (1,)], "id long"))
    assert sorted(map(tuple, verdicts.collect())) == [
        (1, 3, "merged", 0, 0), (2, 3, "merged", 0, 0), (3, 3, "refused", 2, 0),
        (4, 4, "deleted", 0, 0), (5, 5, "refused", 0, 1), (6, 6, "kept", 0, 0)]
    assert {r.x: r.pid for r in changed["ones"].collect()} == {"a": 3, "b": 3, "c": 99, "d": None}


def test_left_out_columns_get_defaults_and_stated_nulls_stay(spark, odd_root):
    film = read_table(spark, odd_root, "film").orderBy("film_id").limit(6).cache()
    out = fresh_location(spark, "film-test")
    table, when = table_name(out), dt.datetime(2026, 7, 1)
    first = film.first().film_id
    R.create_film_table(film.where(F.col("film_id") == first), table, f"{out}/films")
    short = film.select("film_id", "title", "language")
    ids = [r.film_id for r in film.collect()]
    R.deliver_films(short.where(F.col("film_id").isin(ids[:2])), table, when, f"{out}/rejected")
    stated = film.where(F.col("film_id").isin(ids[2:4])).withColumn("rating", F.lit(None).cast("string"))
    R.deliver_films(stated, table, when, f"{out}/rejected")
    R.deliver_films(short.where(F.col("film_id") == ids[4]).withColumn("title", F.lit(None).cast("string")),
                    table, when, f"{out}/rejected")
    got = {r.film_id: r for r in spark.table(table).collect()}
    assert sorted(got) == ids[:4] and got[ids[2]].rating is None
    row = got[ids[1]]
    assert (row.rental_duration, str(row.rental_rate), str(row.replacement_cost), row.rating,
            row.last_update, row.length) == (3, "4.99", "19.99", "G", when, None)
    rejected = spark.read.option("mergeSchema", "true").parquet(f"{out}/rejected")
    assert {(r.film_id, r.reason) for r in rejected.collect()} == \
        {(first, "known film"), (ids[4], "no title")}


def test_one_file_with_another_type_sets_its_month_aside(spark):
    out = fresh_location(spark, "file-schema-test")
    declared = spark.createDataFrame([], "id long, name string").schema
    good = spark.createDataFrame([(1, "a"), (2, "b")], declared)
    good.repartition(2).write.parquet(f"{out}/in/m=1")
    good.write.parquet(f"{out}/in/m=2")
    good.withColumn("id", F.col("id").cast("int")).coalesce(1).write.mode("append").parquet(f"{out}/in/m=2")
    report = file_schemas.load_fitting(spark, f"{out}/in", "m", declared, table_name(out), out)
    assert sorted(map(tuple, report.collect())) == [
        ("1", 2, [], [], [], True), ("2", 4, [], [], ["id"], False)]
    assert spark.table(table_name(out)).count() == 2
    named = spark.read.parquet(f"{out}/deviations").collect()
    assert len(named) == 1 and "m=2" in named[0].file and named[0].retyped == ["id"]
    assert len(list(spark.read.parquet(f"{out}/quarantine/m=2/form=0").collect())) + \
        len(list(spark.read.parquet(f"{out}/quarantine/m=2/form=1").collect())) == 4


def test_reports_with_arguments_equal_the_jobs(spark, odd_root):
    every = jobs.customer_statements(spark, odd_root)
    until, customer = dt.datetime(2026, 4, 1), every.groupBy("customer_id").count() \
        .orderBy(F.desc("count"), "customer_id").first().customer_id
    want = every.where((F.col("customer_id") == customer) & (F.col("entry_time") <= F.lit(until)))
    got = spark.sql(f"SELECT * FROM customer_statement({customer}, TIMESTAMP '2026-04-01')")
    assert sorted(got.collect()) == sorted(want.collect()) != []
    payment, renter = (read_table(spark, odd_root, t) for t in ("payment", "renter"))
    want = R.rewards_report(payment, renter, 1, 2.00, dt.date(2026, 7, 1))
    got = spark.sql("SELECT * FROM rewarded_customers(1, 2.00, DATE '2026-07-01')")
    assert sorted(got.collect()) == sorted(want.collect()) != []
    with pytest.raises(Exception, match="must not be 0"):
        spark.sql("SELECT * FROM rewarded_customers(0, 2.00, DATE '2026-07-01')").collect()
