"""Ordered scans that stay parallel when one key holds a large share of rows.

A plain ``Window.partitionBy(user).orderBy(ts)`` sends every row of a user to
one task, so one heavy user (or the anonymous guest id) decides the run time.
These operators split each key's ordered rows into buckets of a column that
is monotone in the order (for example the minute of the event time):

1. each (key, bucket) partition computes its local running value;
2. a small table of per-bucket totals (keys x buckets rows, pre-aggregated
   map-side) gives every bucket the total of all buckets before it;
3. the two are joined on (key, bucket); the large side is already
   partitioned on those columns, so only the small side moves.

The result equals the single-window answer exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_scan_bucket"


def _sorted(cols: Sequence[str], ascending: bool) -> list[Column]:
    return [F.col(c).asc() if ascending else F.col(c).desc() for c in cols]


def _join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str],
                  null_safe: bool) -> DataFrame:
    """Inner join on ``keys``; with ``null_safe`` nulls match nulls.

    A plain equi-join keeps the left side's existing hash partitioning on the
    keys, so only the small right side is shuffled (or broadcast by AQE).
    """
    if not null_safe:
        return left.join(right, list(keys), "inner")
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    out = left.join(renamed, cond, "inner")
    return out.drop(*[f"_r_{k}" for k in keys])


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column,
                  bucket: Column, name: str, total_name: str | None = None,
                  ascending: bool = True, null_safe: bool = True) -> DataFrame:
    """Add ``name``: the sum of ``value`` over rows of the same key that come at
    or before each row in ``order`` (rows tied on the whole order share it).

    ``bucket`` must not decrease along ``order`` (when ``ascending``), e.g.
    ``floor(ts / 60000)`` for an order starting with ``ts``.
    ``total_name`` optionally adds the key's grand total. Pass
    ``null_safe=False`` when the keys are known to be non-null.
    """
    keys = list(keys)
    base = df.withColumn(_B, bucket).withColumn("_scan_v", value)
    inner = (Window.partitionBy(*keys, _B).orderBy(*_sorted(order, ascending))
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    local = base.withColumn("_scan_in", F.sum("_scan_v").over(inner))

    totals = base.groupBy(*keys, _B).agg(F.sum("_scan_v").alias("_scan_bt"))
    before = (Window.partitionBy(*keys).orderBy(F.col(_B).asc() if ascending else F.col(_B).desc())
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        *keys, _B,
        F.coalesce(F.sum("_scan_bt").over(before), F.lit(0)).alias("_scan_off"),
        F.sum("_scan_bt").over(Window.partitionBy(*keys)).alias("_scan_tot"))

    out = _join_on_keys(local, offsets, [*keys, _B], null_safe)
    out = out.withColumn(name, F.col("_scan_in") + F.col("_scan_off"))
    if total_name:
        out = out.withColumn(total_name, F.col("_scan_tot"))
    return out.drop(_B, "_scan_v", "_scan_in", "_scan_off", "_scan_tot")


def max_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column,
               bucket: Column, name: str) -> DataFrame:
    """Add ``name``: the largest ``value`` among earlier rows of the same key,
    null for the first. ``bucket`` must not decrease along ``order``.

    With a struct that starts with the order columns, this is the row before.
    """
    keys = list(keys)
    base = df.withColumn(_B, bucket).withColumn("_scan_v", value)
    inner = (Window.partitionBy(*keys, _B).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, -1))
    local = base.withColumn("_scan_in", F.max("_scan_v").over(inner))
    before = (Window.partitionBy(*keys).orderBy(_B)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = base.groupBy(*keys, _B).agg(F.max("_scan_v").alias("_scan_top")).select(
        *keys, _B, F.max("_scan_top").over(before).alias("_scan_off"))
    out = _join_on_keys(local, offsets, [*keys, _B], null_safe=True)
    return (out.withColumn(name, F.greatest("_scan_in", "_scan_off"))
            .drop(_B, "_scan_v", "_scan_in", "_scan_off"))


def number_rows(df: DataFrame, order: Sequence[str], bucket: Column, name: str,
                keys: Sequence[str] = (), start: int = 1, ascending: bool = True,
                null_safe: bool = True) -> DataFrame:
    """Number rows ``start, start+1, ...`` per key in ``order`` without gaps.

    ``bucket`` must not decrease along ``order``. With an open order, pass a
    hash bucket of a unique column and that column as the order: the ids are
    then dense and repeatable, in bucket-major order.
    """
    keys = list(keys)
    base = df.withColumn(_B, bucket)
    inner = Window.partitionBy(*keys, _B).orderBy(*_sorted(order, ascending))
    local = base.withColumn("_scan_rn", F.row_number().over(inner))

    counts = base.groupBy(*keys, _B).agg(F.count(F.lit(1)).alias("_scan_bt"))
    before_w = Window.orderBy(F.col(_B).asc() if ascending else F.col(_B).desc())
    if keys:
        before_w = Window.partitionBy(*keys).orderBy(
            F.col(_B).asc() if ascending else F.col(_B).desc())
    offsets = counts.select(
        *keys, _B,
        F.coalesce(F.sum("_scan_bt").over(before_w.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_scan_off"))
    out = _join_on_keys(local, offsets, [*keys, _B], null_safe and bool(keys))
    out = out.withColumn(name, (F.col("_scan_rn") + F.col("_scan_off") + F.lit(start - 1)).cast("long"))
    return out.drop(_B, "_scan_rn", "_scan_off")


def hash_bucket(cols: Sequence[str], buckets: int) -> Column:
    """A stable bucket in ``[0, buckets)`` for an open numbering order."""
    return F.pmod(F.xxhash64(*cols), F.lit(buckets))


def default_buckets(df: DataFrame) -> int:
    """Buckets for open-order numbering: a few per shuffle partition."""
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), 1) * 4


def dense_ids(df: DataFrame, unique_cols: Sequence[str], name: str, start: int = 1,
              buckets: int | None = None) -> DataFrame:
    """Gap-free ids in an open order, repeatable for the same rows."""
    n = buckets or default_buckets(df)
    return number_rows(df, list(unique_cols), hash_bucket(unique_cols, n), name, start=start)


def ordered_ids(df: DataFrame, order: Sequence[str], name: str, start: int = 1,
                partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in the order of ``order``, for any
    distribution of values (no bucket column needed).

    Rows are range-partitioned on the order from sampled bounds, sorted within
    each partition and checkpointed to the shared checkpoint folder, which
    fixes every partition's contents; a row's id is its partition's offset plus
    its position. The offsets table has one row per partition, so it is
    broadcast. Rows tied on the whole order share a partition and take
    consecutive ids.
    """
    from sparkwright.session import ensure_checkpoint_dir
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), 1)
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_oid_pid", F.spark_partition_id())
              .withColumn("_oid_mid", F.monotonically_increasing_id())
              .checkpoint())
    counts = ranged.groupBy("_oid_pid").agg(F.count(F.lit(1)).alias("_oid_n"),
                                            F.min("_oid_mid").alias("_oid_first"))
    before = Window.orderBy("_oid_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_oid_pid", "_oid_first",
                            F.coalesce(F.sum("_oid_n").over(before), F.lit(0)).alias("_oid_off"))
    out = ranged.join(F.broadcast(offsets), "_oid_pid")
    ids = F.col("_oid_off") + (F.col("_oid_mid") - F.col("_oid_first")) + F.lit(start)
    return out.withColumn(name, ids.cast("long")).drop("_oid_pid", "_oid_mid", "_oid_first",
                                                       "_oid_off")
