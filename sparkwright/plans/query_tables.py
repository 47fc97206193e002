"""Query-first tables: one denormalised copy of the play log per access path.

Each table is unique on its full key (a later row for a key replaces an
earlier one) and is stored bucketed on one column of it and sorted by the
rest, so a lookup of one key reads one bucket.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.plans import activity
from sparkwright.session import table_name

CSV_OPTIONS = {"header": "true"}

CONSOLIDATED_SCHEMA = T.StructType([
    T.StructField("artist", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("item_in_session", T.LongType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("level", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("song", T.StringType()),
    T.StructField("user_id", T.LongType()),
])


#: Rows that a bucket holds on average; a lookup reads one bucket.
BUCKET_ROWS = 1_000_000


def bucket_count(rows: int, least: int = 8) -> int:
    """How many buckets keep lookups and writing tasks small for ``rows`` rows."""
    return max(least, -(-rows // BUCKET_ROWS))


def save_query_table(df: DataFrame, name: str, location: str, bucket_key: str,
                     order: Sequence[str], buckets: int) -> None:
    """Store ``df`` bucketed on ``bucket_key`` and sorted by it and ``order``.

    Spark finds the bucket of a value only for tables with a single bucket
    column. Rows are first hash-partitioned the way bucketing hashes them, so
    each task writes one bucket's file instead of a file for every bucket.
    """
    (df.repartition(buckets, bucket_key)
     .write.mode("overwrite").format("parquet").option("path", location)
     .bucketBy(buckets, bucket_key).sortBy(bucket_key, *order)
     .saveAsTable(name))


def key_lookup(table: DataFrame, key: dict, clustering: Sequence[str] = ()) -> DataFrame:
    """Rows that have the values of ``key``, in clustering order. With the
    bucket column in ``key``, only that value's bucket is read."""
    for column, value in key.items():
        table = table.where(F.col(column) == F.lit(value))
    return table.orderBy(*clustering) if clustering else table


def save_query_tables(log: DataFrame, location: str) -> dict[str, str]:
    """Write the three query tables and return their catalogue names.

    Sessions spread better than users, one of whom may have a tenth of the log,
    so both session tables are bucketed by session.
    """
    buckets, run = bucket_count(log.count()), table_name(location)
    layout = {
        "session_item": (activity.session_item(log), "session_id", ["item_in_session"]),
        "session_playlist": (activity.session_playlist(log), "session_id",
                             ["user_id", "item_in_session"]),
        "song_listeners": (activity.song_listeners(log), "song", ["user_id"])}
    names = {t: f"{run}_{t}" for t in layout}
    for t, (rows, key, order) in layout.items():
        save_query_table(rows, names[t], f"{location.rstrip('/')}/{t}", key, order, buckets)
    return names


#: What an answer to a question may have, besides the question's name.
ANSWER = {"user_id": "long", "session_id": "long", "item_in_session": "long", "artist": "string",
          "song": "string", "length": "double", "first_name": "string", "last_name": "string"}


def session_lookups(spark: SparkSession, names: dict[str, str], session_id: int,
                    item_in_session: int, user_id: int) -> DataFrame:
    """What was heard at a place of a session, what a user heard in it, and who
    else heard the first song. Each question reads one bucket of its table; a
    question that finds nothing, or lacks the song, gives no rows."""
    heard = key_lookup(spark.table(names["session_item"]),
                       {"session_id": session_id, "item_in_session": item_in_session})
    found = {"session_item": heard,
             "session_playlist": key_lookup(spark.table(names["session_playlist"]),
                                            {"session_id": session_id, "user_id": user_id})}
    song = heard.first()
    if song is not None and song.song is not None:
        found["song_listeners"] = key_lookup(spark.table(names["song_listeners"]),
                                             {"song": song.song})
    rows = [df.select(F.lit(question).alias("lookup"), *[
        F.col(c) if c in df.columns else F.lit(None).cast(kind).alias(c)
        for c, kind in ANSWER.items()]) for question, df in found.items()]
    return reduce(DataFrame.unionAll, rows)
