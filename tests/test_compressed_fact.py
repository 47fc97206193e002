"""The benchmark fact loads alike from gzip parts and from one joined file."""

import glob
import os

from sparkwright.plans import ssb
from sparkwright.session import fresh_location


def test_joined_gzip_parts_load_without_a_sort(spark):
    out = fresh_location(spark, "gzip-test")
    fact = spark.range(0, 5000, numPartitions=5).selectExpr(
        "id div 3 lo_orderkey", "id lo_custkey", "if(id % 7 = 0, null, id) lo_partkey", "id lo_suppkey",
        "19970101 lo_orderdate", "1 lo_quantity", "id * 100 lo_extendedprice", "2 lo_discount",
        "id * 98 lo_revenue")
    fact.write.options(sep=";", compression="gzip").csv(f"{out}/parts")
    joined = ssb.join_gzip_parts(spark, f"{out}/parts")
    parts = sorted(glob.glob(f"{out}/parts/part-*"))
    assert len(parts) == 5
    whole, = (f for f in os.listdir(joined) if f.endswith(".gz"))
    assert open(f"{joined}/{whole}", "rb").read() == b"".join(open(p, "rb").read() for p in parts)

    single = ssb.load_single_compressed(spark, joined, partitions=4)
    assert single.rdd.getNumPartitions() == 4
    assert sorted(map(str, single.collect())) == sorted(
        map(str, ssb.load_delimited_parts(spark, f"{out}/parts").collect()))
    assert single.count() == 5000
    # Dealing rows without a key would make the one reading task sort them all.
    assert "RoundRobin" not in single._jdf.queryExecution().executedPlan().toString()
