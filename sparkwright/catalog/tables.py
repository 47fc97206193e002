"""Row counts of the raw input tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.sources.tables import read_table

RAW_TABLES = ["listen_events", "song_catalog", "film", "actor_credit", "inventory", "store_staff",
              "renter", "rental", "payment", "bike_trips", "bike_stations", "access_lines"]


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its row count, repeats included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def table_row_counts(spark, root):
    return table_counts({n: read_table(spark, root, n) for n in RAW_TABLES})


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}" for t in RAW_TABLES)


def summarise_columns(df: DataFrame, name: str) -> DataFrame:
    """One row per column of a table: filled and null counts, and the mean,
    spread and bounds that its type allows. One pass over the table."""
    parts = []
    for f in df.schema.fields:
        c, kind = F.col(f"`{f.name}`"), f.dataType
        number = isinstance(kind, T.NumericType)
        text, time = isinstance(kind, T.StringType), isinstance(kind, T.DateType | T.TimestampType)
        of = lambda x, fits, to: (x if fits else F.lit(None)).cast(to)
        parts.append(F.struct(
            F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
            F.count(c).alias("value_count"), F.count_if(c.isNull()).alias("null_count"),
            of(F.avg(c) if number else c, number, "double").alias("mean"),
            of(F.stddev_samp(c) if number else c, number, "double").alias("stddev"),
            of(F.min(c) if number else c, number, "double").alias("min_number"),
            of(F.max(c) if number else c, number, "double").alias("max_number"),
            of(F.min(c) if text else c, text, "string").alias("min_text"),
            of(F.max(c) if text else c, text, "string").alias("max_text"),
            of(F.min(c) if time else c, time, "timestamp").alias("min_time"),
            of(F.max(c) if time else c, time, "timestamp").alias("max_time")))
    return df.agg(F.array(*parts).alias("s")).select(F.inline("s"))


def column_summaries(spark, root):
    """Every column of the raw tables described, to look over before a load."""
    return reduce(DataFrame.unionByName,
                  [summarise_columns(read_table(spark, root, t), t) for t in RAW_TABLES])
