"""Connected components of a large graph, by repeated star contraction.

Each pass hooks every node to the smallest node among its neighbours, first
seen from the larger side, then from the smaller. Long chains halve with
every pass, so a few passes suffice. Minima are aggregated before the shuffle
and edges are joined back to them, so no task gathers a node's neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.session import fresh_location


def _hook(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    far = (both.where("b > a").join(least, "a")
           .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
    near = far.groupBy("a").agg(F.min("b").alias("m"))
    return (far.join(near, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(near.select("a", F.col("m").alias("b"))).distinct())


def components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (long columns ``a`` and ``b``) to the smallest
    node that it is connected with.

    Returns ``node, root`` for all nodes but the roots themselves. Edges from a
    node to itself and repeated edges change nothing. Every pass is written to
    the shared folder, so a lost executor costs one pass at most.
    """
    spark = edges.sparkSession
    current, before = edges.select("a", "b").where("a <> b"), None
    while True:
        where = fresh_location(spark, "links")
        current.write.parquet(where)
        current = spark.read.parquet(where)
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, current = state, _hook(current)
