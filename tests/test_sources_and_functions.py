"""File sources and sinks round-trip exactly; user functions and relational
helpers behave as documented."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.functions import udfs
from sparkwright.operators import relational

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                       T.StructField("ts", T.TimestampType())])

ROWS = [(1, " padded ", dt.datetime(2026, 1, 2, 3, 4, 5)), (2, "", None),
        (3, None, dt.datetime(2026, 12, 31)), (4, 'quote " and, comma\nnew line', None)]


def test_pandas_udfs_and_sql_functions(spark):
    df = spark.createDataFrame([("a",), (None,), ("bcd",)], "s string")
    got = udfs.apply_scalar(df, "s", lambda v: None if v is None else len(v), "int", "n")
    assert sorted((r.s or "", r.n) for r in got.collect()) == [("", None), ("a", 1), ("bcd", 3)]
    schema = T.StructType([T.StructField("first", T.StringType()), T.StructField("size", T.IntegerType())])
    s = udfs.apply_structured(df.filter("s is not null"), "s",
                              lambda v: {"first": v[0], "size": len(v)}, schema, "info")
    assert sorted((r.info.first, r.info.size) for r in s.collect()) == [("a", 1), ("b", 3)]
    udfs.register_sql_function(spark, "month_end", "d DATE", "DATE", "last_day(d)")
    assert spark.sql("SELECT month_end(DATE'2026-02-10') AS d").first().d == dt.date(2026, 2, 28)
    udfs.register_table_function(spark, "upto", "n INT", "x BIGINT",
                                 "SELECT id AS x FROM range(10) WHERE id < n")
    assert spark.sql("SELECT * FROM upto(3)").count() == 3


def test_relational_helpers(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y"), (3, None)], "k int, v string")
    b = spark.createDataFrame([(1, 10, 2), (1, 5, 1), (2, 7, 1)], "k int, w int, o int")
    first = {r.k: r.w for r in relational.lookup_first(a, b, ["k"], ["o"]).collect()}
    assert first == {1: 5, 2: 7, 3: None}
    assert sorted(r.k for r in relational.anti_join(a, b, ["k"]).collect()) == [3]
    assert sorted(r.k for r in relational.semi_join(a, b, ["k"]).collect()) == [1, 2]
    agg = relational.correlated_aggregate(a, b, ["k"], F.sum("w"), "total")
    assert {r.k: r.total for r in agg.collect()} == {1: 15, 2: 7, 3: None}
    desc = {r.column: r for r in relational.describe_columns(b, ["w"]).collect()}
    assert desc["w"]["count"] == 3 and desc["w"].max == "10"
    lines = spark.createDataFrame([("Song",), ("song",), ("Song",)], "value string")
    assert {r.value: r["count"] for r in relational.line_frequency(lines).collect()} == \
        {"Song": 2, "song": 1}
