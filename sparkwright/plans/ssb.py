"""A star-schema benchmark fact (``lineorder``) with its date, part, supplier
and customer dimensions: layout-aware storage and four report queries.

Layout: the fact is bucketed on the part key and sorted by order date, the
part dimension bucketed the same way, so a fact-part join on the part key
reads matching buckets side by side with no shuffle. The small dimensions
are stored plainly; Spark replicates them to every task as broadcast joins
when their measured size is under the broadcast threshold, which is the
Spark form of copying a table to every node.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.plans.query_tables import bucket_count

LINEORDER = T.StructType([
    T.StructField("lo_orderkey", T.LongType()),
    T.StructField("lo_custkey", T.LongType()),
    T.StructField("lo_partkey", T.LongType()),
    T.StructField("lo_suppkey", T.LongType()),
    T.StructField("lo_orderdate", T.IntegerType()),
    T.StructField("lo_quantity", T.IntegerType()),
    T.StructField("lo_extendedprice", T.LongType()),
    T.StructField("lo_discount", T.IntegerType()),
    T.StructField("lo_revenue", T.LongType()),
])

#: How much of a file is in memory while it is copied.
COPY_BYTES = 4 << 20

DIMENSIONS = ("dwdate", "part", "supplier", "customer")


def write_distributed(tables: dict[str, DataFrame], database: str, location: str,
                      buckets: int | None = None) -> dict[str, str]:
    """Store the star with the fact co-located with ``part`` on the part key
    and sorted by order date; returns the catalog table names.

    The number of buckets follows the fact's rows unless it is given."""
    spark = tables["lineorder"].sparkSession
    buckets = buckets or bucket_count(tables["lineorder"].count())
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = {}
    for name, df in tables.items():
        full = f"{database}.{name}"
        names[name] = full
        # Shuffling on the bucket column first gives one file per bucket; that of
        # a part with very many lines is written by several tasks, a file each.
        if name == "lineorder":
            w = (df.hint("rebalance", buckets, F.col("lo_partkey"))
                 .write.bucketBy(buckets, "lo_partkey").sortBy("lo_orderdate"))
        elif name == "part":
            w = df.repartition(buckets, "p_partkey").write.bucketBy(buckets, "p_partkey") \
                .sortBy("p_partkey")
        else:
            w = df.write
        w = w.mode("overwrite").format("parquet").option("path", f"{location}/{name}")
        w.saveAsTable(full)
    return names


def write_plain(tables: dict[str, DataFrame], location: str) -> dict[str, str]:
    """The same tables without any layout, for comparison."""
    out = {}
    for name, df in tables.items():
        out[name] = f"{location}/{name}"
        df.write.mode("overwrite").parquet(out[name])
    return out


def read_distributed(spark: SparkSession, names: dict[str, str]) -> dict[str, DataFrame]:
    return {n: spark.table(t) for n, t in names.items()}


def discount_revenue(t: dict[str, DataFrame], year: int = 1997, discounts=(1, 3),
                     max_quantity: int = 24) -> DataFrame:
    """Revenue gained from discounts in one year for small-quantity lines."""
    lo = t["lineorder"].filter(F.col("lo_discount").between(*discounts)
                               & (F.col("lo_quantity") < max_quantity)
                               & F.col("lo_orderdate").between(year * 10000, year * 10000 + 9999))
    d = t["dwdate"].filter(F.col("d_year") == year).select("d_datekey")
    j = lo.join(d, F.col("lo_orderdate") == F.col("d_datekey"))
    return j.agg(F.sum(F.col("lo_extendedprice") * F.col("lo_discount")).cast("bigint")
                 .alias("revenue"))


def brand_revenue(t: dict[str, DataFrame], category: str = "PROMO",
                  region: str = "AMERICA") -> DataFrame:
    """Revenue by year and brand for one part category and supplier region."""
    p = t["part"].filter(F.col("p_category") == category).select("p_partkey", "p_brand1")
    s = t["supplier"].filter(F.col("s_region") == region).select("s_suppkey")
    j = (t["lineorder"].select("lo_orderdate", "lo_partkey", "lo_suppkey", "lo_revenue")
         .join(p, F.col("lo_partkey") == F.col("p_partkey"))
         .join(s, F.col("lo_suppkey") == F.col("s_suppkey"))
         .join(t["dwdate"].select("d_datekey", "d_year"), F.col("lo_orderdate") == F.col("d_datekey")))
    return j.groupBy("d_year", "p_brand1").agg(F.sum("lo_revenue").cast("bigint").alias("revenue"))


def city_revenue(t: dict[str, DataFrame], cities=("NATION_1", "NATION_5"),
                 yearmonth: str = "Dec1997") -> DataFrame:
    """Revenue between the listed customer and supplier cities in one month."""
    c = t["customer"].filter(F.col("c_city").isin(*cities)).select("c_custkey", "c_city")
    s = t["supplier"].filter(F.col("s_city").isin(*cities)).select("s_suppkey", "s_city")
    d = t["dwdate"].filter(F.col("d_yearmonth") == yearmonth).select("d_datekey", "d_year")
    month = int(dt.datetime.strptime(yearmonth, "%b%Y").strftime("%Y%m")) * 100
    # The dates' own filter doesn't reach the fact; this one cuts it before any join.
    j = (t["lineorder"].where(F.col("lo_orderdate").between(month, month + 99))
         .select("lo_custkey", "lo_suppkey", "lo_orderdate", "lo_revenue")
         .join(d, F.col("lo_orderdate") == F.col("d_datekey"))
         .join(c, F.col("lo_custkey") == F.col("c_custkey"))
         .join(s, F.col("lo_suppkey") == F.col("s_suppkey")))
    return (j.groupBy("c_city", "s_city", "d_year")
            .agg(F.sum("lo_revenue").cast("bigint").alias("revenue"))
            .orderBy(F.asc("d_year"), F.desc("revenue"), F.asc("c_city"), F.asc("s_city")))


def daily_revenue(t: dict[str, DataFrame]) -> DataFrame:
    """Discount revenue per order date for lines whose part exists; on the
    bucketed tables the join runs on the co-location key without a shuffle."""
    j = t["lineorder"].join(t["part"], F.col("lo_partkey") == F.col("p_partkey"))
    return (j.groupBy("lo_orderdate")
            .agg(F.sum(F.col("lo_extendedprice") * F.col("lo_discount")).cast("bigint")
                 .alias("revenue"))
            .orderBy("lo_orderdate"))


# Loading the fact from compressed delimited text --------------------------------

def load_delimited_parts(spark: SparkSession, prefix: str, schema: T.StructType = LINEORDER,
                         sep: str = ";") -> DataFrame:
    """Every part file under ``prefix``, read in parallel (one task per part
    at least; gzip parts cannot be split further)."""
    return spark.read.schema(schema).option("sep", sep).option("header", "false").csv(prefix)


def join_gzip_parts(spark: SparkSession, parts: str) -> str:
    """Join the gzip files of the folder ``parts`` byte for byte into one gzip
    file and return its path, beside the folder.

    The text was compressed in parallel and isn't unpacked again: a gzip file may
    have several members. One task copies the bytes, a piece at a time.
    """
    files = sorted(spark.read.text(parts).inputFiles())

    def join(_: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not files:
            return
        system, first = FileSystem.from_uri(files[0])
        folder = first.rsplit("/", 1)[0] + "-joined"
        system.create_dir(folder)
        with system.open_output_stream(f"{folder}/all.csv.gz", compression=None) as whole:
            for uri in files:
                with system.open_input_stream(FileSystem.from_uri(uri)[1], compression=None) as part:
                    while piece := part.read(COPY_BYTES):
                        whole.write(piece)
        yield pa.record_batch({"files": pa.array([len(files)], pa.int64())})

    spark.range(1, numPartitions=1).mapInArrow(join, "files long").collect()
    return parts.rstrip("/") + "-joined"


def load_single_compressed(spark: SparkSession, path: str, schema: T.StructType = LINEORDER,
                           sep: str = ";", partitions: int | None = None) -> DataFrame:
    """One large gzip file: one task unpacks its lines and deals them to
    ``partitions`` tasks, which parse them.

    Lines are dealt by their place in the file. Without a key Spark would sort
    them first, and the reading task would have to hold the whole file."""
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    lines = spark.read.text(path).repartition(n, F.monotonically_increasing_id())
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    row = F.from_csv("value", columns, {"sep": sep})
    return lines.where(F.trim("value") != "").select(row.alias("row")).select("row.*")
