"""Data-quality checks.

Every check returns rows of ``(check, table, column, observed, expected,
passed)`` computed by one aggregation per table, so only the small report
reaches the driver. :func:`assert_passed` raises on the first failure.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT = T.StructType([
    T.StructField("check", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("column", T.StringType()),
    T.StructField("observed", T.LongType()),
    T.StructField("expected", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])


class CheckFailed(AssertionError):
    pass


def _rows(one_row: DataFrame, entries: Sequence[tuple[str, str, str | None, str]],
          expected: Column | None = None) -> DataFrame:
    """Turn one aggregated row into report rows; ``entries`` name (check,
    table, column, aggregate column)."""
    parts = []
    for check, table, column, agg_col in entries:
        parts.append(F.struct(F.lit(check).alias("check"), F.lit(table).alias("table"),
                              F.lit(column).cast("string").alias("column"),
                              F.col(agg_col).cast("long").alias("observed")))
    out = one_row.select(F.explode(F.array(*parts)).alias("_r")).select("_r.*")
    exp = expected if expected is not None else F.lit(0).cast("long")
    return out.withColumn("expected", exp).withColumn(
        "passed", F.col("observed") == F.col("expected"))


def count_violations(df: DataFrame, table: str,
                     rules: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """One report row per (check, column, violation predicate); nulls in the
    predicate count as passing."""
    aggs = [F.count_if(F.coalesce(pred, F.lit(False))).alias(f"_v{i}")
            for i, (_, _, pred) in enumerate(rules)]
    one = df.agg(*aggs)
    return _rows(one, [(check, table, col, f"_v{i}") for i, (check, col, _) in enumerate(rules)])


def check_not_null(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    return count_violations(df, table, [("not_null", c, F.col(c).isNull()) for c in cols])


def check_unique(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """Key values occurring more than once, plus rows with a null key part."""
    key = list(key)
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    nulls = df.agg(F.count_if(any_null).alias("_x"))
    dups = (df.filter(~any_null).groupBy(*key).agg(F.count(F.lit(1)).alias("_c"))
            .agg(F.count_if(F.col("_c") > 1).alias("_x")))
    one = nulls.unionByName(dups).agg(F.sum("_x").alias("_o"))
    return _rows(one, [("unique", table, ",".join(key), "_o")])


def check_references(child: DataFrame, table: str, column: str,
                     parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-null value has no parent row."""
    keys = parent.select(F.col(parent_column).alias("_pk")).distinct()
    orphans = (child.filter(F.col(column).isNotNull())
               .join(keys, F.col(column) == F.col("_pk"), "left_anti"))
    one = orphans.agg(F.count(F.lit(1)).alias("_o"))
    return _rows(one, [("references", table, column, "_o")])


def check_domain(df: DataFrame, table: str, rules: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """Allowed values, ranges and lengths; each rule is (check, column, violation)."""
    return count_violations(df, table, rules)


def table_presence(tables: dict[str, DataFrame]) -> DataFrame:
    """``has_rows`` and row count per table; expected is written as ``> 0``."""
    parts = [df.agg(F.count(F.lit(1)).alias("observed"))
             .select(F.lit("has_rows").alias("check"), F.lit(name).alias("table"),
                     F.lit(None).cast("string").alias("column"), F.col("observed"))
             for name, df in tables.items()]
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("expected", F.lit("> 0")).withColumn("passed", F.col("observed") > 0)


def null_counts(tables: dict[str, DataFrame], required: dict[str, Sequence[str]]) -> DataFrame:
    """``not_null`` per required column; expected is written as ``0``."""
    parts = [check_not_null(tables[t], t, cols) for t, cols in required.items()]
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("expected", F.lit("0"))


def assert_passed(report: DataFrame) -> DataFrame:
    """Raise naming the first failed check; return the report otherwise."""
    rows = report.collect()
    for r in rows:
        if not r["passed"]:
            raise CheckFailed(f"check {r['check']} failed on {r['table']}"
                              f"{'.' + r['column'] if r['column'] else ''}: "
                              f"observed {r['observed']}, expected {r['expected']}")
    return report


def check_expected(spark: SparkSession, checks: Sequence[tuple[str, list[tuple]]],
                   tables: dict[str, DataFrame] | None = None) -> None:
    """Each SQL query must return exactly its expected rows (as a bag);
    raises at the first mismatch, naming what came instead.

    A query reads catalogue tables, or ``tables`` by their name in braces.
    """
    for sql, expected in checks:
        got = spark.sql(sql, **(tables or {}))
        want = spark.createDataFrame(expected, got.schema)
        surplus, missing = got.exceptAll(want).take(3), want.exceptAll(got).take(3)
        if surplus or missing:
            raise CheckFailed(f"{sql} also returned {[tuple(r) for r in surplus]} "
                              f"and lacked {[tuple(r) for r in missing]}")


def bag_digest(df: DataFrame) -> tuple:
    """Row count and order-free sums of two row hashes: equal bags of rows
    give equal digests, computed by one aggregation without a shuffle of rows."""
    cols = [F.col(c) for c in df.columns]
    h1 = F.xxhash64(*cols)
    h2 = F.hash(*cols).cast("long")
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.sum(h1.cast("decimal(38,0)")).alias("a"),
                 F.sum(h2.cast("decimal(38,0)")).alias("b")).first()
    return (row["n"], row["a"], row["b"])


def checked(df: DataFrame, *checks: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run report-producing checks on ``df`` and raise on any failure."""
    for c in checks:
        assert_passed(c(df))
    return df
