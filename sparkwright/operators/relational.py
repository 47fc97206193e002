"""Relational operators with semantics of their own. Plain selections,
filters, equi-joins and sorts are Spark's own DataFrame methods and are used
directly by the jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_invalid(df: DataFrame, subset: Sequence[str], blank: Sequence[str] = ()) -> DataFrame:
    """Drop rows with a null in ``subset`` or an empty string in ``blank``."""
    out = df.dropna(subset=list(subset))
    for c in blank:
        out = out.filter(F.col(c) != "")
    return out


def lookup_first(left: DataFrame, right: DataFrame, keys: Sequence[str],
                 order: Sequence[str]) -> DataFrame:
    """Left join keeping at most one right row per key: the first in ``order``.
    The right side is reduced to one row per key before the join, so the join
    cannot multiply left rows."""
    keys = list(keys)
    rest = [c for c in right.columns if c not in keys]
    first = (right.groupBy(*keys)
             .agg(F.min_by(F.struct(*rest), F.struct(*order)).alias("_r"))
             .select(*keys, "_r.*"))
    return left.join(first, keys, "left")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left rows with no right row on ``keys``."""
    return left.join(right.select(*keys).distinct(), list(keys), "left_anti")


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left rows with at least one right row on ``keys``, each left row once."""
    return left.join(right.select(*keys), list(keys), "left_semi")


def set_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct left rows that are not right rows."""
    return left.subtract(right)


def correlated_aggregate(outer: DataFrame, inner: DataFrame, keys: Sequence[str],
                         agg: Column, name: str) -> DataFrame:
    """A scalar aggregate of ``inner`` per key attached to every outer row
    (null when the key has no inner rows), computed once per key."""
    per_key = inner.groupBy(*keys).agg(agg.alias(name))
    return outer.join(per_key, list(keys), "left")


def group_concat(df: DataFrame, keys: Sequence[str], col: str, sep: str = ", ",
                 distinct: bool = False, name: str | None = None) -> DataFrame:
    """Sorted values joined with ``sep`` per group; nulls are skipped and an
    all-null group gives null."""
    values = F.collect_set(col) if distinct else F.collect_list(col)
    joined = F.array_join(F.array_sort(values), sep)
    out = df.groupBy(*keys).agg(F.when(F.size(values) > 0, joined).alias(name or col))
    return out


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum per column,
    as one row per column."""
    parts = []
    for c in cols:
        parts.append(F.struct(F.lit(c).alias("column"), F.count(c).alias("count"),
                              F.avg(c).cast("double").alias("mean"),
                              F.stddev_samp(c).cast("double").alias("stddev"),
                              F.min(c).cast("string").alias("min"),
                              F.max(c).cast("string").alias("max")))
    return df.agg(F.array(*parts).alias("_s")).select(F.explode("_s").alias("_r")).select("_r.*")


def line_frequency(lines: DataFrame, col: str = "value") -> DataFrame:
    """Occurrences of each whole line."""
    return lines.groupBy(col).agg(F.count(F.lit(1)).alias("count"))


def top_with_ties(counts: DataFrame, value: str) -> DataFrame:
    """Every row whose ``value`` equals the maximum."""
    best = counts.agg(F.max(value).alias("_best"))
    return (counts.join(F.broadcast(best), F.col(value) == F.col("_best"))
            .drop("_best"))


def sql_over_views(spark, tables: dict[str, DataFrame], sql: str) -> DataFrame:
    """Name DataFrames as temporary views and query them in SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
