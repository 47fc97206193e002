"""Loads of the activity log into a music star that is there already.

Each load takes the plays of one period and has a number. What it adds to a
table lies in a folder of its own, ``<table>/load_no=N``, so a load that is
run again, after a failure or with corrected rows, replaces what it added and
never adds it twice. The folders of a table together are its rows; ``users``
and ``songs``, whose rows change, are kept whole in the folder of each load.

After every load the tables have to give expected results before the next one
may begin.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sparkwright.operators.quality import check_expected
from sparkwright.plans import activity, music

REPORT = ("load_no int, table_name string, rows_before long, rows_inserted long, "
          "rows_changed long, rows_after long")

#: Hold after any load, whatever it brought.
KEYS_ARE_UNIQUE = [
    (f"SELECT COUNT(*) - COUNT(DISTINCT {key}) AS n FROM {{{table}}}", [(0,)])
    for table, key in (("users", "userId"), ("time", "ts"), ("songs", "song_id"))]
EVERY_PLAY_HAS_ITS_ROWS = [
    ("SELECT COUNT(*) AS n FROM {songplays} p LEFT ANTI JOIN {users} u ON p.userId = u.userId", [(0,)]),
    ("SELECT COUNT(*) AS n FROM {songplays} p LEFT ANTI JOIN {time} t ON p.ts = t.ts", [(0,)])]
CHECKS = KEYS_ARE_UNIQUE + EVERY_PLAY_HAS_ITS_ROWS


def _folder(location: str, table: str, load_no: int) -> str:
    return f"{location.rstrip('/')}/{table}/load_no={load_no}"


def read_star(spark: SparkSession, location: str, load_no: int) -> dict[str, DataFrame]:
    """The four tables as they were after a load."""
    added = {t: spark.read.parquet(*[_folder(location, t, n) for n in range(1, load_no + 1)])
             for t in ("songplays", "time")}
    whole = {t: spark.read.parquet(_folder(location, t, load_no)) for t in ("users", "songs")}
    return added | whole


def _latest_users(plays: DataFrame) -> DataFrame:
    """One row per listener, the level that of the latest play."""
    order = F.struct("ts", "sessionId", "itemInSession")
    person = F.struct("firstName", "lastName", "gender")
    return (plays.groupBy("userId").agg(F.min_by(person, order).alias("person"),
                                        F.max_by("level", order).alias("level"))
            .select("userId", "person.*", "level"))


def merge_users(users: DataFrame, batch: DataFrame) -> tuple[DataFrame, Observation]:
    """Insert new users and give known ones their latest level.

    What was inserted and changed is counted while the result is written.
    """
    new = batch.select("userId", *[F.col(c).alias(f"_{c}") for c in batch.columns[1:]],
                       F.lit(True).alias("_in_batch"))
    both = users.withColumn("_known", F.lit(True)).join(new, "userId", "full_outer")
    seen = Observation()
    both = both.observe(
        seen, F.count_if(F.col("_known").isNull()).alias("inserted"),
        F.count_if(F.col("_known") & F.col("_in_batch")
                   & ~F.col("level").eqNullSafe(F.col("_level"))).alias("changed"))
    kept = [F.when(F.col("_known"), F.col(c)).otherwise(F.col(f"_{c}")).alias(c)
            for c in users.columns if c not in ("userId", "level")]
    level = F.when(F.col("_in_batch"), F.col("_level")).otherwise(F.col("level")).alias("level")
    return both.select("userId", *kept, level), seen


def load_increment(spark: SparkSession, log: DataFrame, catalog: DataFrame, location: str,
                   load_no: int, checks: Sequence[tuple[str, list[tuple]]] = CHECKS) -> list[tuple]:
    """Add the plays of ``log`` as load ``load_no`` (from 1) and return a row of
    counts per table, as in ``REPORT``.

    ``checks`` are pairs of SQL over ``{songplays}``, ``{users}``, ``{time}`` and
    ``{songs}`` and the rows it must return; the first that differs raises.
    """
    plays = activity.plays(log)
    if load_no > 1:
        before = read_star(spark, location, load_no - 1)
    else:
        before = {"users": _latest_users(plays).limit(0), "time": plays.select("ts").limit(0)}
    counts = {t: df.count() for t, df in before.items()} if load_no > 1 else {}

    fact = music.fact_plays_lookup(plays, catalog, with_id=False, kept=["ts", "userId"])
    fact.write.mode("overwrite").parquet(_folder(location, "songplays", load_no))
    users, seen = merge_users(before["users"], _latest_users(plays))
    users.write.mode("overwrite").parquet(_folder(location, "users", load_no))
    times = plays.select("ts").distinct().join(before["time"].select("ts"), "ts", "left_anti")
    moment = music.epoch_ms_to_timestamp("ts")
    (times.select("ts", moment.alias("start_time"), F.hour(moment).alias("hour"),
                  F.to_date(moment).alias("day"), F.weekofyear(moment).alias("week"))
     .write.mode("overwrite").parquet(_folder(location, "time", load_no)))
    (catalog.dropDuplicates(["song_id"]).select("song_id", "title", "artist_id", "year", "duration")
     .write.mode("overwrite").parquet(_folder(location, "songs", load_no)))

    after = read_star(spark, location, load_no)
    check_expected(spark, checks, after)
    report = []
    for table in ("songplays", "users", "time", "songs"):
        old, new = counts.get(table, 0), after[table].count()
        inserted = {"users": seen.get["inserted"], "songs": new}.get(table, new - old)
        changed = seen.get["changed"] if table == "users" else 0
        report.append((load_no, table, old, inserted, changed, new))
    return report


def load_periods(spark: SparkSession, log: DataFrame, catalog: DataFrame, location: str,
                 starts_ms: Sequence[int]) -> DataFrame:
    """One load for the plays before each of ``starts_ms`` and one for the rest."""
    bounds = [None, *starts_ms, None]
    report = []
    for load_no, (low, high) in enumerate(zip(bounds, bounds[1:]), 1):
        part = log
        if low is not None:
            part = part.where(F.col("ts") >= low)
        if high is not None:
            part = part.where(F.col("ts") < high)
        report += load_increment(spark, part, catalog, location, load_no)
    return spark.createDataFrame(report, REPORT)
