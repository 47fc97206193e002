"""Normal forms of an album library built from the song catalogue.

An album is a distinct (artist_name, year) with a known year; its songs are
the distinct titles of its records. The library form keeps an album's songs
as a list; first normal form has one row per song; second and third normal
form split albums, artists and songs into keyed tables whose join restores
the first-normal-form rows. The denormalised form pre-joins what a reader
needs in one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.operators.quality import CheckFailed
from sparkwright.operators.scans import ordered_ids


def album_library(catalog: DataFrame) -> DataFrame:
    """One row per album with its sorted distinct song titles."""
    return (catalog.filter(F.col("year") > 0).groupBy("artist_name", "year")
            .agg(F.array_sort(F.collect_set("title")).alias("songs")))


def to_first_normal_form(albums: DataFrame, list_col: str = "songs") -> DataFrame:
    """One row per album and list element, with its 1-based position."""
    return albums.select("artist_name", "year",
                         F.posexplode(list_col).alias("position", "song")) \
        .select("artist_name", "year", (F.col("position") + 1).cast("int").alias("position"),
                "song")


def to_third_normal_form(first_nf: DataFrame) -> dict[str, DataFrame]:
    """Artists, albums and songs with ids numbered 1, 2, ... in name order."""
    artists = ordered_ids(first_nf.select("artist_name").distinct(), ["artist_name"], "artist_id")
    albums = ordered_ids(first_nf.select("artist_name", "year").distinct(),
                         ["artist_name", "year"], "album_id")
    songs = (first_nf.join(albums, ["artist_name", "year"])
             .select("album_id", "position", "song"))
    album_table = albums.join(artists, "artist_name").select("album_id", "artist_id", "year")
    return {"artists": artists.select("artist_id", "artist_name"), "albums": album_table,
            "songs": songs}


def check_dependencies(table: DataFrame, key: str, dependents: list[str]) -> None:
    """Raise unless every dependent column has one value per key."""
    aggs = [F.count_distinct(F.col(c)).alias(c) for c in dependents]
    per_key = table.groupBy(key).agg(*aggs)
    bad = per_key.filter(" OR ".join(f"`{c}` > 1" for c in dependents)).limit(1).collect()
    if bad:
        raise CheckFailed(f"{key} does not determine {dependents}: {bad[0]}")


def rejoin(tables: dict[str, DataFrame]) -> DataFrame:
    """Songs joined to albums to artists: the first-normal-form rows."""
    return (tables["songs"].join(tables["albums"], "album_id").join(tables["artists"], "artist_id")
            .select("artist_name", "year", "position", "song"))


def album_lengths(catalog: DataFrame) -> DataFrame:
    """Per album: distinct songs and total length over distinct (title,
    duration) pairs."""
    pairs = (catalog.filter(F.col("year") > 0)
             .select("artist_name", "year", "title", "duration").distinct())
    return pairs.groupBy("artist_name", "year").agg(
        F.count_distinct("title").alias("songs"), F.sum("duration").alias("total_length"))
