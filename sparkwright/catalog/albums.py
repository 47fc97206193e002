"""Album normal forms built from ``song_catalog``."""

from __future__ import annotations

from sparkwright import schemas
from sparkwright.plans import albums as N
from sparkwright.session import fresh_location
from sparkwright.sources.tables import read_table


def _first_nf(spark, root):
    catalog = read_table(spark, root, "song_catalog", schemas.SONG_CATALOG)
    return N.to_first_normal_form(N.album_library(catalog))


def album_first_normal_form(spark, root):
    return _first_nf(spark, root)


_FIRST_NF_CTE = """
s AS (SELECT DISTINCT artist_name, year, title FROM song_catalog WHERE year > 0),
first_nf AS (
  SELECT artist_name, year,
    CAST(ROW_NUMBER() OVER (PARTITION BY artist_name, year ORDER BY title) AS INTEGER) AS position,
    title AS song
  FROM s)
"""

ALBUM_FIRST_NORMAL_FORM_SQL = "WITH " + _FIRST_NF_CTE + " SELECT * FROM first_nf"


def album_third_normal_form(spark, root):
    """Write the artist, album and song tables, check each dependent column
    has one value per key, and return the album table as written."""
    tables = N.to_third_normal_form(_first_nf(spark, root))
    out = fresh_location(spark, "album_third_normal_form")
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    written = {n: spark.read.parquet(f"{out}/{n}") for n in tables}
    N.check_dependencies(written["albums"], "album_id", ["artist_id", "year"])
    N.check_dependencies(written["artists"], "artist_id", ["artist_name"])
    N.check_dependencies(written["songs"].selectExpr("concat(album_id, ':', position) AS k", "song"),
                         "k", ["song"])
    return written["albums"]


ALBUM_THIRD_NORMAL_FORM_SQL = """
WITH s AS (SELECT DISTINCT artist_name, year FROM song_catalog WHERE year > 0),
a AS (SELECT artist_name, ROW_NUMBER() OVER (ORDER BY artist_name) AS artist_id
      FROM (SELECT DISTINCT artist_name FROM s))
SELECT CAST(ROW_NUMBER() OVER (ORDER BY s.artist_name, s.year) AS BIGINT) AS album_id,
  CAST(a.artist_id AS BIGINT) AS artist_id, s.year
FROM s JOIN a ON a.artist_name = s.artist_name
"""


def album_lengths(spark, root):
    return N.album_lengths(read_table(spark, root, "song_catalog", schemas.SONG_CATALOG))


ALBUM_LENGTHS_SQL = """
WITH p AS (SELECT DISTINCT artist_name, year, title, duration FROM song_catalog WHERE year > 0)
SELECT artist_name, year, COUNT(DISTINCT title) AS songs, SUM(duration) AS total_length
FROM p GROUP BY artist_name, year
"""
