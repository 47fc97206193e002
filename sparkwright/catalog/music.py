"""Music jobs over a folder of tables: each function takes ``(spark, root)``,
reads ``listen_events`` and ``song_catalog`` from ``root`` and returns one
result. The ``*_SQL`` constants state the same results in DuckDB SQL over
views named like the tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sparkwright import schemas
from sparkwright.plans import activity, music
from sparkwright.session import fresh_location
from sparkwright.sources.tables import read_table, table_path


#: The session, the place in it and the user that lookups ask for.
LOOKED_UP = (1, 4, 42)
#: Midnight of 11 and 21 March 2026, where one load of the log ends and the next begins.
LOAD_STARTS_MS = [1773187200000, 1774051200000]


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listen_events", schemas.LISTEN_EVENTS)


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "song_catalog", schemas.SONG_CATALOG)


# Listener activity -----------------------------------------------------------

def running_play_count(spark, root):
    return activity.running_play_count(_log(spark, root))


RUNNING_PLAY_COUNT_SQL = """
SELECT userId, sessionId, itemInSession, ts, page,
  CAST(SUM(CASE WHEN page = 'NextSong' THEN 1 ELSE 0 END) OVER (
    PARTITION BY userId ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
    AS plays_so_far,
  CAST(SUM(CASE WHEN page = 'NextSong' THEN 1 ELSE 0 END) OVER (PARTITION BY userId) AS BIGINT)
    AS user_plays
FROM listen_events
"""


def downgrade_phase(spark, root):
    return activity.downgrade_phase(_log(spark, root))


DOWNGRADE_PHASE_SQL = """
SELECT userId, sessionId, itemInSession, ts, page, level,
  CAST(SUM(CASE WHEN page = 'Submit Downgrade' THEN 1 ELSE 0 END) OVER (
    PARTITION BY userId ORDER BY ts DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    AS BIGINT) AS phase
FROM listen_events
"""


def home_visit_periods(spark, root):
    return activity.home_visit_periods(_log(spark, root))


HOME_VISIT_PERIODS_SQL = """
WITH r AS (
  SELECT userId, page,
    SUM(CASE WHEN page = 'Home' THEN 1 ELSE 0 END) OVER (
      PARTITION BY userId ORDER BY ts DESC, sessionId DESC, itemInSession DESC
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period
  FROM listen_events WHERE page IN ('Home', 'NextSong'))
SELECT userId, CAST(period AS BIGINT) AS period, COUNT(*) AS plays
FROM r WHERE page = 'NextSong' GROUP BY 1, 2
"""


def songs_between_home_visits(spark, root):
    return activity.songs_between_home_visits(_log(spark, root))


SONGS_BETWEEN_HOME_VISITS_SQL = """
WITH r AS (
  SELECT userId, page,
    SUM(CASE WHEN page = 'Home' THEN 1 ELSE 0 END) OVER (
      PARTITION BY userId ORDER BY ts DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
      AS period
  FROM listen_events),
g AS (SELECT userId, period, COUNT(*) AS n FROM r WHERE page = 'NextSong' GROUP BY 1, 2)
SELECT CAST(AVG(n) AS DOUBLE) AS avg_plays FROM g
"""


def user_timeline(spark, root):
    return activity.user_timeline(_log(spark, root))


USER_TIMELINE_SQL = """
SELECT userId,
  ROW_NUMBER() OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession) AS step,
  ts, sessionId, itemInSession, page, song, level
FROM listen_events WHERE userId <> ''
"""


def pages_guests_never_visit(spark, root):
    return activity.pages_guests_never_visit(_log(spark, root))


PAGES_GUESTS_NEVER_VISIT_SQL = """
SELECT DISTINCT page FROM listen_events
WHERE page IS NOT NULL
  AND page NOT IN (SELECT page FROM listen_events WHERE userId = '' AND page IS NOT NULL)
"""


def top_artists(spark, root):
    return activity.top_artists(_log(spark, root))


TOP_ARTISTS_SQL = """
SELECT artist, COUNT(*) AS plays FROM listen_events
WHERE page = 'NextSong' AND artist IS NOT NULL
GROUP BY artist ORDER BY plays DESC, artist LIMIT 10
"""


def top_artists_tied(spark, root):
    return activity.top_artists_tied(_log(spark, root))


TOP_ARTISTS_TIED_SQL = """
WITH c AS (SELECT artist, COUNT(*) AS plays FROM listen_events
           WHERE artist IS NOT NULL GROUP BY artist)
SELECT artist, plays FROM c WHERE plays = (SELECT MAX(plays) FROM c)
"""


def distinct_users_by_gender(spark, root):
    return activity.distinct_users_by_gender(_log(spark, root))


DISTINCT_USERS_BY_GENDER_SQL = """
SELECT gender, COUNT(DISTINCT userId) AS users FROM listen_events
WHERE userId <> '' GROUP BY gender
"""


def listening_time_per_user(spark, root):
    return activity.listening_time_per_user(_log(spark, root))


LISTENING_TIME_PER_USER_SQL = """
SELECT userId, SUM(length) AS total_length, COUNT(*) AS plays
FROM listen_events WHERE page = 'NextSong' GROUP BY userId
"""


def song_length_by_level_gender(spark, root):
    return activity.song_length_by_level_gender(_log(spark, root))


SONG_LENGTH_BY_LEVEL_GENDER_SQL = """
SELECT level, gender, AVG(length) AS avg_length, MAX(length) AS max_length, COUNT(*) AS plays
FROM listen_events WHERE page = 'NextSong' AND length IS NOT NULL GROUP BY 1, 2
"""


def song_title_frequency(spark, root):
    return activity.song_title_frequency(_log(spark, root))


SONG_TITLE_FREQUENCY_SQL = """
SELECT lower(song) AS title, COUNT(*) AS plays FROM listen_events
WHERE song IS NOT NULL GROUP BY 1
"""


def plays_per_hour(spark, root):
    return activity.plays_per_hour(_log(spark, root))


PLAYS_PER_HOUR_SQL = """
SELECT CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour, COUNT(*) AS plays
FROM listen_events WHERE page = 'NextSong' GROUP BY 1 ORDER BY 1
"""


def session_item(spark, root):
    return activity.session_item(_log(spark, root))


SESSION_ITEM_SQL = """
SELECT DISTINCT sessionId AS session_id, itemInSession AS item_in_session, artist, song, length
FROM listen_events WHERE artist IS NOT NULL AND artist <> ''
"""


def session_playlist(spark, root):
    return activity.session_playlist(_log(spark, root))


SESSION_PLAYLIST_SQL = """
SELECT DISTINCT TRY_CAST(userId AS BIGINT) AS user_id, sessionId AS session_id,
  itemInSession AS item_in_session, artist, song, firstName AS first_name,
  lastName AS last_name
FROM listen_events
WHERE artist IS NOT NULL AND artist <> '' AND TRY_CAST(userId AS BIGINT) IS NOT NULL
"""


def song_listeners(spark, root):
    return activity.song_listeners(_log(spark, root))


SONG_LISTENERS_SQL = """
WITH r AS (
  SELECT song, TRY_CAST(userId AS BIGINT) AS user_id, firstName AS first_name,
    lastName AS last_name,
    ROW_NUMBER() OVER (PARTITION BY song, TRY_CAST(userId AS BIGINT)
                       ORDER BY ts DESC, sessionId DESC, itemInSession DESC) AS rn
  FROM listen_events
  WHERE artist IS NOT NULL AND artist <> '' AND TRY_CAST(userId AS BIGINT) IS NOT NULL)
SELECT song, user_id, first_name, last_name FROM r WHERE rn = 1
"""


CONSOLIDATED_EVENTS_SQL = """
SELECT artist, firstName AS first_name, gender, itemInSession AS item_in_session,
  lastName AS last_name, length, level, location, sessionId AS session_id, song,
  TRY_CAST(userId AS BIGINT) AS user_id
FROM listen_events WHERE artist IS NOT NULL AND artist <> ''
"""


def event_query_tables(spark, root):
    """Write the consolidated play file and the three query tables, and
    return the consolidated rows as read back from the file."""
    from sparkwright.plans.query_tables import build_event_query_tables
    out = fresh_location(spark, "event_query_tables")
    return build_event_query_tables(spark, _log(spark, root), out)


EVENT_QUERY_TABLES_SQL = CONSOLIDATED_EVENTS_SQL


def query_table_lookups(spark, root):
    """Store the query tables and ask them about place 4 of session 1, user 42."""
    from sparkwright.plans import query_tables
    names = query_tables.save_query_tables(_log(spark, root),
                                           fresh_location(spark, "query_table_lookups"))
    return query_tables.session_lookups(spark, names, *LOOKED_UP)


QUERY_TABLE_LOOKUPS_SQL = "WITH item AS (" + SESSION_ITEM_SQL + "), playlist AS (" \
    + SESSION_PLAYLIST_SQL + "), listeners AS (" + SONG_LISTENERS_SQL + """),
heard AS (SELECT * FROM item WHERE session_id = 1 AND item_in_session = 4)
SELECT 'session_item' AS lookup, CAST(NULL AS BIGINT) AS user_id, session_id, item_in_session,
  artist, song, length, CAST(NULL AS VARCHAR) AS first_name, CAST(NULL AS VARCHAR) AS last_name
FROM heard
UNION ALL
SELECT 'session_playlist', user_id, session_id, item_in_session, artist, song, NULL, first_name,
  last_name
FROM playlist WHERE session_id = 1 AND user_id = 42
UNION ALL
SELECT 'song_listeners', user_id, NULL, NULL, NULL, song, NULL, first_name, last_name
FROM listeners WHERE song IN (SELECT song FROM heard)
"""


# Star schema ------------------------------------------------------------------

def song_dimension(spark, root):
    return music.song_dimension(_catalog(spark, root))


SONG_DIMENSION_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog
WHERE song_id IS NOT NULL
"""


def artist_dimension(spark, root):
    return music.artist_dimension(_catalog(spark, root))


ARTIST_DIMENSION_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
  artist_latitude AS latitude, artist_longitude AS longitude
FROM song_catalog WHERE artist_id IS NOT NULL
"""


def user_dimension_distinct(spark, root):
    return music.user_dimension_distinct(_log(spark, root))


USER_DIMENSION_DISTINCT_SQL = """
SELECT DISTINCT TRY_CAST(userId AS BIGINT) AS user_id, firstName AS first_name,
  lastName AS last_name, gender, level
FROM listen_events WHERE page = 'NextSong' AND TRY_CAST(userId AS BIGINT) IS NOT NULL
"""


def user_dimension_current(spark, root):
    return music.user_dimension_current(_log(spark, root))


_USERS_CURRENT_CTES = """
p AS (
  SELECT TRY_CAST(userId AS BIGINT) AS user_id, firstName, lastName, gender, level,
    ts, sessionId, itemInSession
  FROM listen_events WHERE page = 'NextSong' AND TRY_CAST(userId AS BIGINT) IS NOT NULL),
f AS (SELECT user_id, firstName AS first_name, lastName AS last_name, gender,
        ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession) AS rn
      FROM p),
l AS (SELECT user_id, level,
        ROW_NUMBER() OVER (PARTITION BY user_id
                           ORDER BY ts DESC, sessionId DESC, itemInSession DESC) AS rn
      FROM p),
users_current AS (
  SELECT f.user_id, first_name, last_name, gender, level
  FROM f JOIN l ON f.user_id = l.user_id WHERE f.rn = 1 AND l.rn = 1)
"""

USER_DIMENSION_CURRENT_SQL = "WITH " + _USERS_CURRENT_CTES + " SELECT * FROM users_current"


def time_dimension(spark, root):
    return music.time_dimension(music.play_times(_log(spark, root)))


TIME_DIMENSION_SQL = """
WITH t AS (SELECT DISTINCT epoch_ms(ts) AS start_time FROM listen_events
           WHERE page = 'NextSong')
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour,
  CAST(day(start_time) AS INTEGER) AS day, CAST(weekofyear(start_time) AS INTEGER) AS week,
  CAST(month(start_time) AS INTEGER) AS month, CAST(year(start_time) AS INTEGER) AS year,
  CAST(dayofweek(start_time) + 1 AS INTEGER) AS weekday
FROM t
"""


def catalogue_match_audit(spark, root):
    return music.catalogue_match_audit(_log(spark, root), _catalog(spark, root))


CATALOGUE_MATCH_AUDIT_SQL = """
WITH p AS (SELECT song, artist, length, COUNT(*) AS plays FROM listen_events
           WHERE page = 'NextSong' GROUP BY 1, 2, 3),
c AS (SELECT DISTINCT title, artist_name, song_id, duration FROM song_catalog)
SELECT p.song, p.artist, p.length, c.song_id, c.duration,
  p.length = c.duration AS exact_match,
  floor(p.length) = floor(c.duration) AS whole_second_match, p.plays
FROM p JOIN c ON c.title = p.song AND c.artist_name = p.artist
"""

# The relational fact: every play with its first exact catalogue match.
_RELATIONAL_FACT_CTE = """
first_match AS (
  SELECT title, artist_name, duration, MIN(song_id) AS song_id,
    arg_min(artist_id, song_id) AS artist_id
  FROM song_catalog WHERE song_id IS NOT NULL GROUP BY 1, 2, 3),
fact AS (
  SELECT ROW_NUMBER() OVER (ORDER BY l.ts, l.sessionId, l.itemInSession) AS songplay_id,
    epoch_ms(l.ts) AS start_time, TRY_CAST(l.userId AS BIGINT) AS user_id, l.level,
    m.song_id, m.artist_id, l.sessionId AS session_id, l.location, l.userAgent AS user_agent
  FROM listen_events l
  LEFT JOIN first_match m
    ON m.title = l.song AND m.artist_name = l.artist AND m.duration = l.length
  WHERE l.page = 'NextSong')
"""


def relational_music_load(spark, root):
    """Reset and load the five relational tables; return the play fact."""
    location = fresh_location(spark, "relational_music_load")
    database = "music_" + location.rsplit("-", 1)[-1]
    music.build_relational_star(spark, _log(spark, root), _catalog(spark, root),
                                location, database)
    return spark.table(f"{database}.songplays")


RELATIONAL_MUSIC_LOAD_SQL = "WITH " + _RELATIONAL_FACT_CTE + " SELECT * FROM fact"


def plays_per_song(spark, root):
    fact = music.fact_plays_lookup(_log(spark, root), _catalog(spark, root), with_id=False)
    return music.plays_per_song(fact)


PLAYS_PER_SONG_SQL = "WITH " + _RELATIONAL_FACT_CTE + """
SELECT song_id, COUNT(*) AS plays FROM fact GROUP BY song_id
"""


def plays_with_users(spark, root):
    log = _log(spark, root)
    fact = music.fact_plays_lookup(log, _catalog(spark, root), with_id=False)
    return music.plays_with_users(fact, music.user_dimension_current(log))


PLAYS_WITH_USERS_SQL = "WITH " + _RELATIONAL_FACT_CTE + ", " + _USERS_CURRENT_CTES + """
SELECT f.start_time, f.session_id, f.user_id, u.first_name, u.last_name, u.gender,
  f.level AS play_level, u.level AS current_level
FROM fact f JOIN users_current u ON f.user_id = u.user_id
"""


def lake_music_star(spark, root):
    """Build the lake star and return its play fact as written."""
    out = fresh_location(spark, "lake_music_star")
    locs = music.build_lake_star(spark, _log(spark, root), _catalog(spark, root), out)
    return spark.read.schema(LAKE_FACT_SCHEMA).parquet(locs["songplays"])


def plays_with_songs(spark, root):
    """Build the lake star, read its fact and songs back and join them."""
    out = fresh_location(spark, "plays_with_songs")
    locs = music.build_lake_star(spark, _log(spark, root), _catalog(spark, root), out)
    fact = spark.read.schema(LAKE_FACT_SCHEMA).parquet(locs["songplays"])
    songs = spark.read.schema(LAKE_SONGS_SCHEMA).parquet(locs["songs"])
    return music.plays_with_songs(fact, songs)


PLAYS_WITH_SONGS_SQL = """
WITH s AS (SELECT DISTINCT song_id, title, artist_id, artist_name, year, duration
           FROM song_catalog),
f AS (SELECT epoch_ms(l.ts) AS start_time, l.userId AS user_id, l.sessionId AS session_id,
        s.song_id
      FROM listen_events l
      JOIN s ON s.title = l.song AND s.artist_name = l.artist AND s.duration = l.length
      WHERE l.page = 'NextSong'),
d AS (SELECT DISTINCT song_id, title, artist_id, artist_name, year, duration
      FROM song_catalog WHERE song_id IS NOT NULL)
SELECT f.start_time, f.user_id, f.session_id, f.song_id, d.title, d.artist_name, d.year,
  d.duration
FROM f JOIN d ON f.song_id = d.song_id
"""


def warehouse_music_load(spark, root):
    out = fresh_location(spark, "warehouse_music_load")
    locs = music.build_warehouse_star(spark, _log(spark, root), _catalog(spark, root), out)
    return spark.read.parquet(locs["songplays"])


def hourly_music_load(spark, root):
    """Run the scheduled load, fail on any failed check, return the fact."""
    from sparkwright.operators.quality import assert_passed
    out = fresh_location(spark, "hourly_music_load")
    locs = music.build_hourly_star(spark, _log(spark, root), _catalog(spark, root), out)
    assert_passed(music.star_checks(spark, locs))
    return spark.read.parquet(locs["songplays"])


HOURLY_FACT_SQL = """
SELECT md5(CAST(l.sessionId AS VARCHAR)
           || strftime(epoch_ms((l.ts // 1000) * 1000), '%Y-%m-%d %H:%M:%S')) AS songplay_id,
  epoch_ms((l.ts // 1000) * 1000) AS start_time, TRY_CAST(l.userId AS BIGINT) AS user_id,
  l.level, c.song_id, c.artist_id, l.sessionId AS session_id, l.location,
  l.userAgent AS user_agent
FROM listen_events l
LEFT JOIN song_catalog c
  ON c.title = l.song AND c.artist_name = l.artist AND floor(c.duration) = floor(l.length)
WHERE l.page = 'NextSong'
"""

HOURLY_MUSIC_LOAD_SQL = HOURLY_FACT_SQL


def star_quality_checks(spark, root):
    """Run the scheduled load and report its checks (raising on a failure)."""
    from sparkwright.operators.quality import assert_passed
    out = fresh_location(spark, "star_quality_checks")
    locs = music.build_hourly_star(spark, _log(spark, root), _catalog(spark, root), out)
    report = music.star_checks(spark, locs)
    assert_passed(report)
    return report


STAR_QUALITY_CHECKS_SQL = """
WITH songplays AS (""" + HOURLY_FACT_SQL + """),
users AS (""" + USER_DIMENSION_DISTINCT_SQL + """),
songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog
          WHERE song_id IS NOT NULL),
artists AS (""" + ARTIST_DIMENSION_SQL + """),
time AS (SELECT DISTINCT start_time FROM songplays WHERE start_time IS NOT NULL),
r AS (
  SELECT 'has_rows' AS "check", 'songplays' AS "table", NULL AS "column",
    (SELECT COUNT(*) FROM songplays) AS observed, '> 0' AS expected
  UNION ALL SELECT 'has_rows', 'users', NULL, (SELECT COUNT(*) FROM users), '> 0'
  UNION ALL SELECT 'has_rows', 'songs', NULL, (SELECT COUNT(*) FROM songs), '> 0'
  UNION ALL SELECT 'has_rows', 'artists', NULL, (SELECT COUNT(*) FROM artists), '> 0'
  UNION ALL SELECT 'has_rows', 'time', NULL, (SELECT COUNT(*) FROM time), '> 0'
  UNION ALL SELECT 'not_null', 'songplays', 'songplay_id',
    (SELECT COUNT(*) FROM songplays WHERE songplay_id IS NULL), '0'
  UNION ALL SELECT 'not_null', 'songplays', 'start_time',
    (SELECT COUNT(*) FROM songplays WHERE start_time IS NULL), '0'
  UNION ALL SELECT 'not_null', 'users', 'user_id',
    (SELECT COUNT(*) FROM users WHERE user_id IS NULL), '0'
  UNION ALL SELECT 'not_null', 'songs', 'song_id',
    (SELECT COUNT(*) FROM songs WHERE song_id IS NULL), '0'
  UNION ALL SELECT 'not_null', 'artists', 'artist_id',
    (SELECT COUNT(*) FROM artists WHERE artist_id IS NULL), '0'
  UNION ALL SELECT 'not_null', 'time', 'start_time',
    (SELECT COUNT(*) FROM time WHERE start_time IS NULL), '0')
SELECT "check", "table", CAST("column" AS VARCHAR) AS "column", CAST(observed AS BIGINT) AS observed,
  expected,
  CASE WHEN expected = '> 0' THEN observed > 0 ELSE observed = 0 END AS passed
FROM r
"""


def listen_incremental_load(spark, root):
    """Stream the log into the matched-play sink and return the sink content.

    The table may be one file or a folder of parts; as a pattern, its path
    gives the stream the files of either.
    """
    from sparkwright.streaming.incremental import incremental_play_load
    out = fresh_location(spark, "listen_incremental_load")
    source = table_path(root, "listen_events")
    sink = incremental_play_load(spark, f"{source[:-1]}[{source[-1]}]", _catalog(spark, root),
                                 f"{out}/sink", f"{out}/checkpoint")
    return spark.read.parquet(sink)


LISTEN_INCREMENTAL_LOAD_SQL = """
WITH s AS (SELECT DISTINCT song_id, artist_id, title, artist_name, duration FROM song_catalog)
SELECT epoch_ms(l.ts) AS start_time, l.userId AS user_id, l.level, s.song_id, s.artist_id,
  l.sessionId AS session_id, l.location, l.userAgent AS user_agent
FROM listen_events l
JOIN s ON s.title = l.song AND s.artist_name = l.artist AND s.duration = l.length
WHERE l.page = 'NextSong'
"""

# Column types of the lake star as written, for reading it back.
LAKE_FACT_SCHEMA = T.StructType([
    T.StructField("songplay_id", T.LongType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("location", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])

LAKE_SONGS_SCHEMA = T.StructType([
    T.StructField("song_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("year", T.LongType()),
    T.StructField("artist_id", T.StringType()),
])


def session_lengths(spark, root):
    return activity.session_lengths(_log(spark, root))


SESSION_LENGTHS_SQL = """
SELECT userId, sessionId, COUNT(*) AS actions, COUNT(*) FILTER (WHERE page = 'NextSong') AS plays,
  MIN(ts) AS first_ts, MAX(ts) AS last_ts, MAX(ts) - MIN(ts) AS duration_ms
FROM listen_events GROUP BY userId, sessionId
"""


# Order of events -----------------------------------------------------------------

def late_events(spark, root):
    return activity.late_events(_log(spark, root), read_table(spark, root, "listen_arrivals"))


LATE_EVENTS_SQL = """
WITH a AS (SELECT DISTINCT sessionId, itemInSession, userId, page, ts FROM listen_events),
d AS (SELECT r.arrival_id, a.*, MAX(a.ts) OVER (PARTITION BY a.sessionId ORDER BY r.arrival_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
      FROM listen_arrivals r JOIN a USING (sessionId, itemInSession))
SELECT arrival_id, sessionId, itemInSession, userId, page, ts, latest - ts AS late_by_ms
FROM d WHERE latest > ts
"""


def user_level_history(spark, root):
    return activity.user_level_history(_log(spark, root))


USER_LEVEL_HISTORY_SQL = """
WITH a AS (SELECT userId, ts, sessionId, itemInSession, MIN(level) AS level
           FROM listen_events WHERE userId <> '' GROUP BY ALL),
b AS (SELECT *, row_number() OVER w AS n, lag(level) OVER w AS last FROM a
      WINDOW w AS (PARTITION BY userId ORDER BY ts, sessionId, itemInSession)),
c AS (SELECT * FROM b WHERE n = 1 OR level IS DISTINCT FROM last)
SELECT userId, CAST(row_number() OVER w AS INTEGER) AS period, level,
  epoch_ms(ts) AS valid_from, epoch_ms(lead(ts) OVER w) AS valid_to
FROM c WINDOW w AS (PARTITION BY userId ORDER BY n)
"""


def song_feedback(spark, root):
    return activity.song_feedback(_log(spark, root))


SONG_FEEDBACK_SQL = """
WITH a AS (SELECT DISTINCT sessionId, itemInSession, page, artist, song FROM listen_events),
r AS (SELECT * FROM a WHERE page IN ('Thumbs Up', 'Thumbs Down', 'Add to Playlist')),
p AS (SELECT * FROM a WHERE page = 'NextSong')
SELECT p.artist, p.song, COUNT(*) FILTER (r.page = 'Thumbs Up') AS thumbs_up,
  COUNT(*) FILTER (r.page = 'Thumbs Down') AS thumbs_down,
  COUNT(*) FILTER (r.page = 'Add to Playlist') AS playlist_adds
FROM r ASOF JOIN p ON r.sessionId = p.sessionId AND r.itemInSession > p.itemInSession
GROUP BY p.artist, p.song
"""


def music_star_increments(spark, root):
    """Load the log in three parts into one star; what each load did to it."""
    from sparkwright.plans.music_increments import load_periods
    return load_periods(spark, _log(spark, root), _catalog(spark, root),
                        fresh_location(spark, "music_star_increments"), LOAD_STARTS_MS)


MUSIC_STAR_INCREMENTS_SQL = """
WITH p AS (
  SELECT *, 1 + CAST(ts >= 1773187200000 AS INT) + CAST(ts >= 1774051200000 AS INT) AS load_no
  FROM listen_events WHERE page = 'NextSong'),
l AS (SELECT CAST(unnest([1, 2, 3]) AS INT) AS load_no),
u AS (
  SELECT userId, load_no, arg_max(level, (ts, sessionId, itemInSession)) AS level
  FROM p GROUP BY ALL),
steps AS (
  SELECT *, lag(level) OVER (PARTITION BY userId ORDER BY load_no) AS old_level,
    row_number() OVER (PARTITION BY userId ORDER BY load_no) = 1 AS is_new
  FROM u),
added AS (
  SELECT load_no, 'songplays' AS table_name, COUNT(*) AS inserted, 0 AS changed FROM p GROUP BY 1
  UNION ALL
  SELECT load_no, 'users', COUNT(*) FILTER (is_new),
    COUNT(*) FILTER (NOT is_new AND level IS DISTINCT FROM old_level) FROM steps GROUP BY 1
  UNION ALL
  SELECT load_no, 'time', COUNT(*), 0 FROM (SELECT MIN(load_no) AS load_no FROM p GROUP BY ts)
  GROUP BY 1),
grown AS (
  SELECT l.load_no, t.table_name, coalesce(inserted, 0) AS inserted, coalesce(changed, 0) AS changed,
    SUM(coalesce(inserted, 0)) OVER (PARTITION BY t.table_name ORDER BY l.load_no) AS total
  FROM l CROSS JOIN (SELECT unnest(['songplays', 'users', 'time']) AS table_name) t
  LEFT JOIN added a ON a.load_no = l.load_no AND a.table_name = t.table_name),
s AS (SELECT COUNT(DISTINCT song_id) AS n FROM song_catalog)
SELECT load_no, table_name, CAST(total - inserted AS BIGINT) AS rows_before,
  CAST(inserted AS BIGINT) AS rows_inserted, CAST(changed AS BIGINT) AS rows_changed,
  CAST(total AS BIGINT) AS rows_after
FROM grown
UNION ALL
SELECT load_no, 'songs', CASE WHEN load_no = 1 THEN 0 ELSE n END, n, 0, n FROM l CROSS JOIN s
"""
