"""Key changes and deletes in a parent table, passed on to the tables that refer
to it.

Parquet tables have no foreign keys. When accounts are merged, every row that
names the old key has to name the one that survives, and a parent that is still
referred to must not go.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.session import fresh_location


class CircularChange(ValueError):
    pass


def follow_changes(changes: DataFrame) -> DataFrame:
    """Where each key of ``old, new`` ends, changes of ``new`` included.

    If 1 becomes 2 and 2 becomes 3, both end at 3. Every pass joins the changes
    with themselves and doubles the steps that a row has taken, so a chain of a
    million takes twenty passes. Keys that go round in a circle raise, as does
    one with two different ends; repeated changes are one.
    """
    spark, steps = changes.sparkSession, 1
    current, moving, total = changes.select("old", "new").distinct(), None, None
    while True:
        where = fresh_location(spark, "key-changes")
        current.write.parquet(where)
        current = spark.read.parquet(where)
        if total is None:
            total, keys = current.agg(F.count("*"), F.count_distinct("old")).first()
            if total != keys:
                raise ValueError(f"{total - keys} keys are to become two different ones")
        onward = current.select(F.col("old").alias("new"), F.col("new").alias("next"))
        moving = current.join(onward, "new", "left_semi").count()
        if not moving:
            return current
        if steps > total:  # a chain that ends would have ended by now
            raise CircularChange(f"the changes of {moving} keys never end")
        current = current.join(onward, "new", "left").select(
            "old", F.coalesce("next", "new").alias("new"))
        steps *= 2


def renamed(rows: DataFrame, column: str, ends: DataFrame) -> DataFrame:
    """``rows`` with the keys in ``column`` replaced by where they end."""
    other = ends.select(F.col("old").alias("_old"), F.col("new").alias("_new"))
    return (rows.join(other, rows[column] == other["_old"], "left")
            .withColumn(column, F.coalesce("_new", column)).drop("_old", "_new"))


def references(children: dict[str, tuple[DataFrame, str]], key: str) -> DataFrame:
    """How many rows of each child table name each key: ``key`` and a column for
    each child. ``children`` gives a table and its referring column by name."""
    counts = [rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias(key))
              .agg(F.count("*").alias("n")).withColumn("child", F.lit(name))
              for name, (rows, column) in children.items()]
    return (reduce(DataFrame.unionByName, counts).groupBy(key)
            .agg(*[F.coalesce(F.max(F.when(F.col("child") == name, F.col("n"))), F.lit(0)).alias(name)
                   for name in children]))


def change_keys(parent: DataFrame, key: str, children: dict[str, tuple[DataFrame, str]],
                merges: DataFrame, deletes: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Merge and delete rows of ``parent`` and pass the changes on.

    ``merges`` (``old, new``) come first and are followed to their ends, then the
    keys in ``deletes`` go unless a child row still names them. Returns the
    verdict on each parent row, ``<key>, survivor, outcome`` (merged, deleted,
    refused or kept) and a count of rows for each child, and the child tables
    with their new keys. Child rows whose key ``parent`` lacks stay as they are.
    If any merge is circular, this raises before anything is changed.
    """
    ends = follow_changes(merges)
    changed = {name: renamed(rows, column, ends) for name, (rows, column) in children.items()}
    held = references({n: (changed[n], children[n][1]) for n in children}, key)
    asked = deletes.select(F.col(deletes.columns[0]).alias(key), F.lit(True).alias("_delete")).distinct()
    judged = (parent.select(key).join(ends.withColumnRenamed("old", key), key, "left")
              .join(asked, key, "left").join(held, key, "left"))
    counts = [F.coalesce(n, F.lit(0)).alias(n) for n in children]
    free = reduce(lambda a, b: a & b, [F.coalesce(n, F.lit(0)) == 0 for n in children])
    outcome = (F.when(F.col("new").isNotNull(), "merged").when(F.col("_delete").isNull(), "kept")
               .when(free, "deleted").otherwise("refused"))
    return judged.select(key, F.coalesce("new", key).alias("survivor"), outcome.alias("outcome"),
                         *counts), changed
