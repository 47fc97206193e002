"""The music star schema: songs, artists, users and time around a play fact.

Four load styles share these builders and differ only in their options:

* lake: exact catalogue match, inner join, sparse unique play ids,
  partitioned Parquet output;
* warehouse: whole-second duration match, distinct fact rows, dense ids;
* hourly: left join on the whole-second match, MD5 play id, checks;
* relational: first exact match per play, dense ids in event order, users
  upserted to one row each.

The catalogue is reference data of bounded size; the log grows. Joins are left
to Spark: it broadcasts the catalogue when its size estimate is small enough
and otherwise shuffles on the match key, with AQE splitting hot songs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.functions.scalars import epoch_ms_to_timestamp, weekday, whole_number
from sparkwright.operators.loads import write_partitioned
from sparkwright.operators.scans import dense_ids, number_rows
from sparkwright.plans.activity import plays

# Event-time buckets (ten seconds) for numbering plays in time order.
PLAY_ID_BUCKET_MS = 10_000


# Dimensions ---------------------------------------------------------------

def song_dimension(catalog: DataFrame, with_artist_name: bool = False) -> DataFrame:
    cols = ["song_id", "title", "artist_id"] + (["artist_name"] if with_artist_name else []) \
        + ["year", "duration"]
    return catalog.filter(F.col("song_id").isNotNull()).select(*cols).distinct()


def artist_dimension(catalog: DataFrame) -> DataFrame:
    return (catalog.filter(F.col("artist_id").isNotNull())
            .select("artist_id", F.col("artist_name").alias("name"),
                    F.col("artist_location").alias("location"),
                    F.col("artist_latitude").alias("latitude"),
                    F.col("artist_longitude").alias("longitude"))
            .distinct())


def artist_dimension_first(catalog: DataFrame) -> DataFrame:
    """One row per artist id: the record with the smallest song id wins."""
    first = F.min_by(F.struct(F.col("artist_name").alias("name"),
                              F.col("artist_location").alias("location"),
                              F.col("artist_latitude").alias("latitude"),
                              F.col("artist_longitude").alias("longitude")),
                     F.col("song_id"))
    return (catalog.filter(F.col("artist_id").isNotNull()).groupBy("artist_id")
            .agg(first.alias("_a")).select("artist_id", "_a.*"))


def _signed_in_plays(log: DataFrame) -> DataFrame:
    return plays(log).withColumn("user_id", whole_number("userId")) \
        .filter(F.col("user_id").isNotNull())


def user_dimension_distinct(log: DataFrame) -> DataFrame:
    """Distinct listener tuples among plays; a level change gives two rows."""
    return (_signed_in_plays(log)
            .select("user_id", F.col("firstName").alias("first_name"),
                    F.col("lastName").alias("last_name"), "gender", "level")
            .distinct())


def user_dimension_current(log: DataFrame) -> DataFrame:
    """One row per listener: names and gender from the first play, level from
    the latest, in (ts, sessionId, itemInSession) order. A single aggregation
    with map-side partial results, so a heavy listener does not pin one task."""
    order = F.struct("ts", "sessionId", "itemInSession")
    first = F.min_by(F.struct(F.col("firstName").alias("first_name"),
                              F.col("lastName").alias("last_name"), F.col("gender")), order)
    return (_signed_in_plays(log).groupBy("user_id")
            .agg(first.alias("_f"), F.max_by("level", order).alias("level"))
            .select("user_id", "_f.first_name", "_f.last_name", "_f.gender", "level"))


def time_dimension(start_times: DataFrame, weekday_style: str = "sunday1") -> DataFrame:
    """Distinct start times with hour, day, ISO week, month, year and weekday."""
    t = start_times.select("start_time").distinct()
    c = F.col("start_time")
    return t.select("start_time", F.hour(c).alias("hour"), F.dayofmonth(c).alias("day"),
                    F.weekofyear(c).alias("week"), F.month(c).alias("month"),
                    F.year(c).alias("year"), weekday(c, weekday_style).alias("weekday"))


def play_times(log: DataFrame) -> DataFrame:
    return plays(log).select(epoch_ms_to_timestamp("ts").alias("start_time"))


# Facts --------------------------------------------------------------------

def _exact_key():
    return [F.col("song") == F.col("title"), F.col("artist") == F.col("artist_name"),
            F.col("length") == F.col("duration")]


def _whole_second_key():
    return [F.col("song") == F.col("title"), F.col("artist") == F.col("artist_name"),
            F.floor("length") == F.floor("duration")]


def fact_plays_matched(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lake fact: plays matching a catalogue song exactly; a play matching two
    songs gives two rows; ids unique but sparse."""
    songs = catalog.select("song_id", "title", "artist_id", "artist_name", "year",
                           "duration").distinct()
    p = plays(log).select("ts", "userId", "level", "sessionId", "location", "userAgent",
                          "song", "artist", "length")
    joined = p.join(songs, _exact_key(), "inner")
    start = epoch_ms_to_timestamp("ts")
    return joined.select(
        F.monotonically_increasing_id().alias("songplay_id"),
        start.alias("start_time"), F.col("userId").alias("user_id"), "level",
        "song_id", "artist_id", F.col("sessionId").alias("session_id"), "location",
        F.col("userAgent").alias("user_agent"),
        F.year(start).alias("year"), F.month(start).alias("month"))


def fact_plays_distinct(log: DataFrame, catalog: DataFrame, start: int = 0) -> DataFrame:
    """Warehouse fact: distinct fact tuples of plays matching a catalogue
    record in whole seconds, numbered ``start, start+1, ...``."""
    p = plays(log).select("ts", "userId", "level", "sessionId", "location", "userAgent",
                          "song", "artist", "length")
    c = catalog.select("title", "artist_name", "duration", "song_id", "artist_id")
    rows = (p.join(c, _whole_second_key(), "inner")
            .select(epoch_ms_to_timestamp("ts").alias("start_time"),
                    whole_number("userId").alias("user_id"), "level", "song_id", "artist_id",
                    F.col("sessionId").alias("session_id"), "location",
                    F.col("userAgent").alias("user_agent"))
            .distinct())
    cols = rows.columns
    out = dense_ids(rows, cols, "songplay_id", start=start)
    return out.select("songplay_id", *cols)


def fact_plays_hashed(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Hourly fact: every play, left-joined to all whole-second matches, with
    an MD5 id of the session and start second (it may repeat)."""
    p = plays(log).select("ts", "userId", "level", "sessionId", "location", "userAgent",
                          "song", "artist", "length")
    c = catalog.select("title", "artist_name", "duration", "song_id", "artist_id")
    joined = p.join(c, _whole_second_key(), "left")
    start = epoch_ms_to_timestamp("ts", whole_seconds=True)
    pid = F.md5(F.concat(F.col("sessionId").cast("string"),
                         F.date_format(start, "yyyy-MM-dd HH:mm:ss")))
    return joined.select(pid.alias("songplay_id"), start.alias("start_time"),
                         whole_number("userId").alias("user_id"), "level", "song_id",
                         "artist_id", F.col("sessionId").alias("session_id"), "location",
                         F.col("userAgent").alias("user_agent"))


def first_exact_match(catalog: DataFrame) -> DataFrame:
    """One catalogue row per (title, artist, duration): the smallest song id."""
    return (catalog.filter(F.col("song_id").isNotNull())
            .groupBy("title", "artist_name", "duration")
            .agg(F.min_by(F.struct("song_id", "artist_id"), F.col("song_id")).alias("_m"))
            .select("title", "artist_name", "duration", "_m.song_id", "_m.artist_id"))


def fact_plays_lookup(log: DataFrame, catalog: DataFrame, with_id: bool = True,
                      kept: Sequence[str] = ()) -> DataFrame:
    """Relational fact: one row per play with its first exact catalogue match
    (or nulls), numbered 1, 2, ... in (ts, sessionId, itemInSession) order.
    ``kept`` names columns of the log that an unnumbered fact keeps as they are."""
    p = plays(log).select("ts", "userId", "level", "sessionId", "itemInSession", "location",
                          "userAgent", "song", "artist", "length")
    joined = p.join(first_exact_match(catalog), _exact_key(), "left")
    rows = joined.select("ts", "sessionId", "itemInSession", "userId",
                         epoch_ms_to_timestamp("ts").alias("start_time"),
                         whole_number("userId").alias("user_id"), "level", "song_id",
                         "artist_id", F.col("sessionId").alias("session_id"), "location",
                         F.col("userAgent").alias("user_agent"))
    cols = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id",
            "location", "user_agent"]
    if not with_id:
        return rows.select(*kept, *cols)
    numbered = number_rows(rows, ["ts", "sessionId", "itemInSession"],
                           F.floor(F.col("ts") / F.lit(PLAY_ID_BUCKET_MS)), "songplay_id")
    return numbered.select("songplay_id", *cols)


# Reads over a built star ---------------------------------------------------

def plays_with_songs(fact: DataFrame, songs: DataFrame) -> DataFrame:
    s = songs.select("song_id", "title", "artist_id", "artist_name", "year", "duration").distinct()
    return (fact.select("start_time", "user_id", "session_id", "song_id")
            .join(s, "song_id")
            .select("start_time", "user_id", "session_id", "song_id", "title", "artist_name",
                    "year", "duration"))


def plays_with_users(fact: DataFrame, users: DataFrame) -> DataFrame:
    return (fact.filter(F.col("user_id").isNotNull())
            .select("start_time", "session_id", "user_id", F.col("level").alias("play_level"))
            .join(users.select("user_id", "first_name", "last_name", "gender",
                               F.col("level").alias("current_level")), "user_id")
            .select("start_time", "session_id", "user_id", "first_name", "last_name", "gender",
                    "play_level", "current_level"))


def plays_per_song(fact: DataFrame) -> DataFrame:
    return fact.groupBy("song_id").agg(F.count(F.lit(1)).alias("plays"))


def catalogue_match_audit(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Played (song, artist, length) beside same-named catalogue records, with
    exact and whole-second duration agreement. Plays are counted before the
    join so the catalogue fan-out multiplies groups, not rows."""
    p = (plays(log).groupBy("song", "artist", "length")
         .agg(F.count(F.lit(1)).alias("plays")))
    c = catalog.select("title", "artist_name", "song_id", "duration").distinct()
    j = p.join(c, (F.col("song") == F.col("title")) & (F.col("artist") == F.col("artist_name")))
    return j.select("song", "artist", "length", "song_id", "duration",
                    (F.col("length") == F.col("duration")).alias("exact_match"),
                    (F.floor("length") == F.floor("duration")).alias("whole_second_match"),
                    "plays")


# Whole jobs -----------------------------------------------------------------

STAR_TABLES = ("songplays", "users", "songs", "artists", "time")

RELATIONAL_TABLES = {
    "songplays": T.StructType([
        T.StructField("songplay_id", T.LongType(), False),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("level", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("user_agent", T.StringType())]),
    "users": T.StructType([
        T.StructField("user_id", T.LongType(), False),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("level", T.StringType())]),
    "songs": T.StructType([
        T.StructField("song_id", T.StringType(), False),
        T.StructField("title", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("year", T.LongType()),
        T.StructField("duration", T.DoubleType())]),
    "artists": T.StructType([
        T.StructField("artist_id", T.StringType(), False),
        T.StructField("name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType())]),
    "time": T.StructType([
        T.StructField("start_time", T.TimestampType(), False),
        T.StructField("hour", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("weekday", T.IntegerType())]),
}


def build_lake_star(spark: SparkSession, log: DataFrame, catalog: DataFrame,
                    output: str) -> dict[str, str]:
    """Write the five-table lake star as Parquet under ``output``; a rerun
    overwrites every table. Returns the table locations."""
    out = {t: f"{output.rstrip('/')}/{t}" for t in STAR_TABLES}
    songs = song_dimension(catalog, with_artist_name=True)
    write_partitioned(songs, out["songs"], ["year", "artist_id"])
    artist_dimension(catalog).write.mode("overwrite").parquet(out["artists"])
    # Each table reads only its own few columns of the log, so none of it is kept in memory.
    user_dimension_distinct(log).write.mode("overwrite").parquet(out["users"])
    write_partitioned(time_dimension(play_times(log)), out["time"], ["year", "month"])
    write_partitioned(fact_plays_matched(log, catalog).drop("songplay_id"), out["songplays"],
                      ["year", "month"], row_id="songplay_id")
    return out


def build_warehouse_star(spark: SparkSession, log: DataFrame, catalog: DataFrame,
                         output: str) -> dict[str, str]:
    """Replace the two staging tables, then load the fact first and the four
    dimensions after it, time rows coming from the fact's start times."""
    base = output.rstrip("/")
    out = {t: f"{base}/{t}" for t in STAR_TABLES}
    staging_events, staging_songs = f"{base}/staging_events", f"{base}/staging_songs"
    log.write.mode("overwrite").parquet(staging_events)
    catalog.write.mode("overwrite").parquet(staging_songs)
    events = spark.read.parquet(staging_events)
    songs = spark.read.parquet(staging_songs)
    fact_plays_distinct(events, songs).write.mode("overwrite").parquet(out["songplays"])
    fact = spark.read.parquet(out["songplays"])
    user_dimension_distinct(events).write.mode("overwrite").parquet(out["users"])
    song_dimension(songs).write.mode("overwrite").parquet(out["songs"])
    artist_dimension(songs).write.mode("overwrite").parquet(out["artists"])
    time_dimension(fact, "sunday0").write.mode("overwrite").parquet(out["time"])
    return out


def build_hourly_star(spark: SparkSession, log: DataFrame, catalog: DataFrame,
                      output: str) -> dict[str, str]:
    """Stage both inputs, append the hashed fact, empty and reload the four
    dimensions. Checks are run separately by :func:`star_checks`."""
    base = output.rstrip("/")
    out = {t: f"{base}/{t}" for t in STAR_TABLES}
    log.write.mode("overwrite").parquet(f"{base}/staging_events")
    catalog.write.mode("overwrite").parquet(f"{base}/staging_songs")
    events = spark.read.parquet(f"{base}/staging_events")
    songs = spark.read.parquet(f"{base}/staging_songs")
    fact_plays_hashed(events, songs).write.mode("append").parquet(out["songplays"])
    fact = spark.read.parquet(out["songplays"])
    user_dimension_distinct(events).write.mode("overwrite").parquet(out["users"])
    song_dimension(songs).write.mode("overwrite").parquet(out["songs"])
    artist_dimension(songs).write.mode("overwrite").parquet(out["artists"])
    time_dimension(fact.filter(F.col("start_time").isNotNull()), "sunday0") \
        .write.mode("overwrite").parquet(out["time"])
    return out


STAR_REQUIRED = {
    "songplays": ["songplay_id", "start_time"],
    "users": ["user_id"],
    "songs": ["song_id"],
    "artists": ["artist_id"],
    "time": ["start_time"],
}


def star_checks(spark: SparkSession, locations: dict[str, str]) -> DataFrame:
    """Row presence for the five tables and null counts of required columns."""
    from sparkwright.operators.quality import null_counts, table_presence
    tables = {t: spark.read.parquet(p) for t, p in locations.items()}
    return table_presence(tables).unionByName(null_counts(tables, STAR_REQUIRED))


def build_relational_star(spark: SparkSession, log: DataFrame, catalog: DataFrame,
                          location: str, database: str = "music") -> dict[str, str]:
    """Drop and recreate the five typed tables, then load every play with its
    first catalogue match, users upserted to one row each, the first record
    per artist, and distinct play times (Monday = 0)."""
    from sparkwright.operators.loads import align_to, reset_tables
    reset_tables(spark, database, RELATIONAL_TABLES, location)
    loads = {
        "songplays": fact_plays_lookup(log, catalog),
        "users": user_dimension_current(log),
        "songs": song_dimension(catalog),
        "artists": artist_dimension_first(catalog),
        "time": time_dimension(play_times(log), "monday0"),
    }
    for name, df in loads.items():
        align_to(df, RELATIONAL_TABLES[name]).write.insertInto(f"{database}.{name}")
    return {t: f"{location}/{t}" for t in RELATIONAL_TABLES}
