"""The bucketed scans must equal a single window over each key, including a
key that holds most rows, tied order values and null keys."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from sparkwright.operators.scans import dense_ids, number_rows, running_total


def _bag(rows):
    """Rows as a sorted list; nulls sort first."""
    return sorted((tuple((v is not None, v if v is not None else 0) for v in r) for r in rows))


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c", None])
        ts = rnd.randrange(0, 600_000, 250)  # many ties
        out.append((key, ts, rnd.randrange(3), i, rnd.random() < 0.3))
    return out


def test_running_total_matches_window(spark):
    df = spark.createDataFrame(_rows(), "k string, ts long, s long, i long, flag boolean")
    value = F.col("flag").cast("long")
    got = running_total(df, ["k"], ["ts"], value, F.floor(F.col("ts") / 60000), "run", "tot")
    w = Window.partitionBy("k").orderBy("ts").rangeBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("run", F.sum(value).over(w)) \
        .withColumn("tot", F.sum(value).over(Window.partitionBy("k")))
    cols = ["k", "ts", "s", "i", "flag", "run", "tot"]
    assert _bag(got.select(cols).collect()) == _bag(want.select(cols).collect())


def test_running_total_descending_composite_order(spark):
    df = spark.createDataFrame(_rows(seed=11), "k string, ts long, s long, i long, flag boolean")
    value = F.col("flag").cast("long")
    got = running_total(df, ["k"], ["ts", "s", "i"], value, F.floor(F.col("ts") / 30000),
                        "run", ascending=False)
    w = (Window.partitionBy("k").orderBy(F.desc("ts"), F.desc("s"), F.desc("i"))
         .rangeBetween(Window.unboundedPreceding, 0))
    want = df.withColumn("run", F.sum(value).over(w))
    assert _bag(got.select("i", "run").collect()) == _bag(want.select("i", "run").collect())


def test_number_rows_matches_row_number(spark):
    df = spark.createDataFrame(_rows(seed=3), "k string, ts long, s long, i long, flag boolean")
    got = number_rows(df, ["ts", "i"], F.floor(F.col("ts") / 10000), "n", keys=["k"])
    w = Window.partitionBy("k").orderBy("ts", "i")
    want = df.withColumn("n", F.row_number().over(w))
    assert _bag(got.select("i", "n").collect()) == _bag(want.select("i", "n").collect())


def test_global_numbering_is_dense_and_ordered(spark):
    df = spark.createDataFrame(_rows(seed=5), "k string, ts long, s long, i long, flag boolean")
    got = number_rows(df, ["ts", "i"], F.floor(F.col("ts") / 5000), "n", start=1)
    rows = got.orderBy("n").collect()
    assert [r.n for r in rows] == list(range(1, len(rows) + 1))
    assert [(r.ts, r.i) for r in rows] == sorted((r.ts, r.i) for r in rows)


def test_dense_ids_are_gap_free_and_repeatable(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "pid")
    a = dense_ids(df, ["pid"], "sid", start=0, buckets=13)
    ids = sorted(r.sid for r in a.collect())
    assert ids == list(range(5000))
    b = dense_ids(df, ["pid"], "sid", start=0, buckets=13)
    assert sorted(a.collect()) == sorted(b.collect())


def test_ordered_ids_follow_the_order(spark):
    from sparkwright.operators.scans import ordered_ids
    names = [f"{c}{i:03d}" for c in "TTTTTabz" for i in range(40)]
    df = spark.createDataFrame([(n,) for n in set(names)], "name string")
    got = ordered_ids(df, ["name"], "id", partitions=5).collect()
    by_id = [r.name for r in sorted(got, key=lambda r: r.id)]
    assert by_id == sorted(set(names))
    assert sorted(r.id for r in got) == list(range(1, len(set(names)) + 1))


def test_running_total_property_against_python(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    rows = st.lists(st.tuples(st.sampled_from(["u", "v", ""]), st.integers(0, 40),
                              st.booleans()), min_size=1, max_size=40)

    @settings(max_examples=15, deadline=None)
    @given(rows)
    def check(data):
        df = spark.createDataFrame([(k, t, f, i) for i, (k, t, f) in enumerate(data)],
                                   "k string, ts long, flag boolean, i long")
        got = running_total(df, ["k"], ["ts"], F.col("flag").cast("long"),
                            F.floor(F.col("ts") / 7), "run", ascending=False)
        want = {i: sum(1 for k2, t2, f2 in data if k2 == k and t2 >= t and f2)
                for i, (k, t, f) in enumerate(data)}
        assert {r.i: r.run for r in got.collect()} == want
    check()
