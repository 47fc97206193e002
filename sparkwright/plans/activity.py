"""Listener activity over the music service's action log.

The log has one row per action with the source's own field names (``userId``,
``sessionId``, ``itemInSession``, ``ts`` in epoch milliseconds). Logged-out
visitors share the empty user id, and one listener can hold a large share of
all rows, so per-user ordered work goes through the bucketed scans of
:mod:`sparkwright.operators.scans` instead of one window per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkwright.functions.scalars import epoch_ms_to_timestamp, whole_number
from sparkwright.operators.scans import max_before, number_rows, running_total

PLAY = "NextSong"
HOME = "Home"
DOWNGRADE = "Submit Downgrade"

# Width of the time buckets that split one user's ordered rows across tasks.
USER_BUCKET_MS = 60_000


def _minute(ts: str = "ts", width_ms: int = USER_BUCKET_MS):
    return F.floor(F.col(ts) / F.lit(width_ms))


def _flag(cond) -> F.Column:
    return F.coalesce(cond.cast("long"), F.lit(0))


def plays(log: DataFrame) -> DataFrame:
    """Rows that are song plays."""
    return log.filter(F.col("page") == PLAY)


def running_play_count(log: DataFrame, bucket_ms: int = USER_BUCKET_MS) -> DataFrame:
    """Each row with the user's plays at or before its time, and the user's total."""
    rows = log.select("userId", "sessionId", "itemInSession", "ts", "page")
    out = running_total(rows, ["userId"], ["ts"], _flag(F.col("page") == PLAY),
                        _minute(width_ms=bucket_ms), "plays_so_far", "user_plays",
                        null_safe=False)
    return out.select("userId", "sessionId", "itemInSession", "ts", "page",
                      "plays_so_far", "user_plays")


def downgrade_phase(log: DataFrame, bucket_ms: int = USER_BUCKET_MS) -> DataFrame:
    """Each row with the number of the user's downgrades at or after its time."""
    rows = log.select("userId", "sessionId", "itemInSession", "ts", "page", "level")
    out = running_total(rows, ["userId"], ["ts"], _flag(F.col("page") == DOWNGRADE),
                        _minute(width_ms=bucket_ms), "phase", ascending=False,
                        null_safe=False)
    return out.select("userId", "sessionId", "itemInSession", "ts", "page", "level", "phase")


def home_visit_periods(log: DataFrame, bucket_ms: int = USER_BUCKET_MS) -> DataFrame:
    """Plays per (user, period), a period counting home visits row by row from
    the latest action backwards, so tied times still fall in separate periods."""
    rows = (log.filter(F.col("page").isin(HOME, PLAY))
            .select("userId", "sessionId", "itemInSession", "ts", "page"))
    numbered = running_total(rows, ["userId"], ["ts", "sessionId", "itemInSession"],
                             _flag(F.col("page") == HOME), _minute(width_ms=bucket_ms),
                             "period", ascending=False, null_safe=False)
    return (numbered.filter(F.col("page") == PLAY)
            .groupBy("userId", "period").agg(F.count(F.lit(1)).alias("plays")))


def songs_between_home_visits(log: DataFrame, bucket_ms: int = USER_BUCKET_MS) -> DataFrame:
    """Mean number of plays per (user, period between home visits); one row.

    Periods count the user's home visits at or after each row's time, so rows
    tied in time share a period.
    """
    rows = log.filter(F.col("page").isin(HOME, PLAY)).select("userId", "ts", "page")
    numbered = running_total(rows, ["userId"], ["ts"], _flag(F.col("page") == HOME),
                             _minute(width_ms=bucket_ms), "period", ascending=False,
                             null_safe=False)
    per_period = (numbered.filter(F.col("page") == PLAY)
                  .groupBy("userId", "period").agg(F.count(F.lit(1)).alias("n")))
    return per_period.agg(F.avg("n").cast("double").alias("avg_plays"))


def user_timeline(log: DataFrame, bucket_ms: int = USER_BUCKET_MS) -> DataFrame:
    """Each signed-in user's actions numbered 1, 2, ... in time order."""
    rows = (log.filter(F.col("userId") != "")
            .select("userId", "ts", "sessionId", "itemInSession", "page", "song", "level"))
    out = number_rows(rows, ["ts", "sessionId", "itemInSession"], _minute(width_ms=bucket_ms),
                      "step", keys=["userId"], null_safe=False)
    return out.select("userId", "step", "ts", "sessionId", "itemInSession", "page", "song", "level")


def pages_guests_never_visit(log: DataFrame) -> DataFrame:
    """Pages never requested by a row with the empty (guest) user id.

    One aggregation per page, instead of a join of all pages against guest pages.
    """
    return (log.filter(F.col("page").isNotNull())
            .groupBy("page").agg(F.bool_or(F.col("userId") == "").alias("_guest"))
            .filter(~F.col("_guest")).select("page"))


def artist_plays(log: DataFrame, plays_only: bool = True) -> DataFrame:
    rows = plays(log) if plays_only else log
    return (rows.filter(F.col("artist").isNotNull())
            .groupBy("artist").agg(F.count(F.lit(1)).alias("plays")))


def top_artists(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played artists, ties broken by name."""
    return artist_plays(log).orderBy(F.col("plays").desc(), F.col("artist").asc()).limit(k)


def top_artists_tied(log: DataFrame) -> DataFrame:
    """Every artist tied for the most rows."""
    counts = artist_plays(log, plays_only=False)
    best = counts.agg(F.max("plays").alias("_best"))
    # One row by construction, so broadcasting it is always safe.
    return (counts.join(F.broadcast(best), F.col("plays") == F.col("_best"))
            .select("artist", "plays"))


def distinct_users_by_gender(log: DataFrame) -> DataFrame:
    return (log.filter(F.col("userId") != "")
            .groupBy("gender").agg(F.count_distinct("userId").alias("users")))


def listening_time_per_user(log: DataFrame) -> DataFrame:
    return (plays(log).groupBy("userId")
            .agg(F.sum("length").alias("total_length"), F.count(F.lit(1)).alias("plays")))


def song_length_by_level_gender(log: DataFrame) -> DataFrame:
    return (plays(log).filter(F.col("length").isNotNull())
            .groupBy("level", "gender")
            .agg(F.avg("length").alias("avg_length"), F.max("length").alias("max_length"),
                 F.count(F.lit(1)).alias("plays")))


def song_title_frequency(log: DataFrame) -> DataFrame:
    """Plays per title, letter case ignored."""
    return (log.filter(F.col("song").isNotNull())
            .groupBy(F.lower("song").alias("title")).agg(F.count(F.lit(1)).alias("plays")))


def plays_per_hour(log: DataFrame) -> DataFrame:
    """Plays per UTC hour of day, in hour order."""
    return (plays(log).groupBy(F.hour(epoch_ms_to_timestamp("ts")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("plays")).orderBy("hour"))


def consolidated_events(log: DataFrame) -> DataFrame:
    """Actions that name an artist, in the consolidated play-file layout."""
    return (log.filter(F.col("artist").isNotNull() & (F.col("artist") != ""))
            .select("artist", F.col("firstName").alias("first_name"), "gender",
                    F.col("itemInSession").alias("item_in_session"),
                    F.col("lastName").alias("last_name"), "length", "level", "location",
                    F.col("sessionId").alias("session_id"), "song",
                    whole_number("userId").alias("user_id")))


def session_item(log: DataFrame) -> DataFrame:
    """Artist, title and length per (session, item); copies collapse to one row."""
    return (consolidated_events(log)
            .select("session_id", "item_in_session", "artist", "song", "length")
            .dropDuplicates(["session_id", "item_in_session"]))


def session_playlist(log: DataFrame) -> DataFrame:
    """A signed-in user's songs per session with the user's name."""
    return (consolidated_events(log).filter(F.col("user_id").isNotNull())
            .select("user_id", "session_id", "item_in_session", "artist", "song",
                    "first_name", "last_name")
            .dropDuplicates(["user_id", "session_id", "item_in_session"]))


def song_listeners(log: DataFrame) -> DataFrame:
    """Every (song, user) pair once, with the name on the user's latest such row."""
    rows = (log.filter(F.col("artist").isNotNull() & (F.col("artist") != ""))
            .withColumn("user_id", whole_number("userId"))
            .filter(F.col("user_id").isNotNull()))
    latest = F.max_by(F.struct(F.col("firstName").alias("first_name"),
                               F.col("lastName").alias("last_name")),
                      F.struct("ts", "sessionId", "itemInSession"))
    return (rows.groupBy("song", "user_id").agg(latest.alias("_n"))
            .select("song", "user_id", "_n.first_name", "_n.last_name"))


def session_lengths(log: DataFrame) -> DataFrame:
    """Per (user, session): actions, plays, and first and last action time."""
    return (log.groupBy("userId", "sessionId")
            .agg(F.count(F.lit(1)).alias("actions"),
                 F.count_if(F.col("page") == PLAY).alias("plays"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
            .withColumn("duration_ms", F.col("last_ts") - F.col("first_ts")))


# Order of events -----------------------------------------------------------------

def late_events(log: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Deliveries that came after a later action of their session, and how
    much later that action was. Copies of an action count once, each of its
    deliveries by itself."""
    actions = log.groupBy("sessionId", "itemInSession").agg(
        *[F.any_value(c).alias(c) for c in ("userId", "page", "ts")])
    came = arrivals.join(actions, ["sessionId", "itemInSession"])
    seen = max_before(came, ["sessionId"], ["arrival_id"], F.col("ts"),
                      F.floor(F.col("arrival_id") / 100_000), "latest")
    return seen.where("latest > ts").select(
        "arrival_id", "sessionId", "itemInSession", "userId", "page", "ts",
        (F.col("latest") - F.col("ts")).alias("late_by_ms"))


def user_level_history(log: DataFrame) -> DataFrame:
    """Each known user's free and paid periods: ``valid_to`` is the start of
    the next one, null for the last. Only rows that change the level are
    ordered per user; everything before runs in buckets of a minute."""
    order = ["ts", "sessionId", "itemInSession"]
    actions = (log.where("userId <> ''").groupBy("userId", *order)
               .agg(F.min("level").alias("level")))
    seen = max_before(actions, ["userId"], order, F.struct(*order, "level"),
                      F.floor(F.col("ts") / 60_000), "last")
    starts = seen.where(F.col("last").isNull() | ~F.col("level").eqNullSafe(F.col("last.level")))
    periods = Window.partitionBy("userId").orderBy(*order)
    return starts.select(
        "userId", F.row_number().over(periods).alias("period"), "level",
        epoch_ms_to_timestamp("ts").alias("valid_from"),
        epoch_ms_to_timestamp(F.lead("ts").over(periods)).alias("valid_to"))


REACTIONS = {"thumbs_up": "Thumbs Up", "thumbs_down": "Thumbs Down",
             "playlist_adds": "Add to Playlist"}


def song_feedback(log: DataFrame) -> DataFrame:
    """Reactions counted for the song that was playing: the latest play before
    the reaction in its session."""
    actions = (log.where(F.col("page").isin("NextSong", *REACTIONS.values()))
               .groupBy("sessionId", "itemInSession")
               .agg(*[F.any_value(c).alias(c) for c in ("page", "artist", "song")]))
    play = F.when(F.col("page") == "NextSong", F.struct("itemInSession", "artist", "song"))
    seen = max_before(actions.select("sessionId", "itemInSession", "page", play.alias("play")),
                      ["sessionId"], ["itemInSession"], F.col("play"),
                      F.floor(F.col("itemInSession") / 10_000), "playing")
    return (seen.where((F.col("page") != "NextSong") & F.col("playing").isNotNull())
            .groupBy("playing.artist", "playing.song")
            .agg(*[F.count_if(F.col("page") == page).alias(name)
                   for name, page in REACTIONS.items()]))
