"""Command: build the lake music star from a folder of raw tables.

    python -m sparkwright.plans.lake_music --input IN --output OUT

Reads ``listen_events`` and ``song_catalog`` with their explicit schemas and
writes songs, artists, users, time and songplays as Parquet under ``OUT``,
overwriting a previous run.
"""

from __future__ import annotations

import argparse

from sparkwright import schemas
from sparkwright.plans.music import build_lake_star
from sparkwright.session import build_session
from sparkwright.sources.tables import read_table


def main(argv: list[str] | None = None) -> dict[str, str]:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True, help="folder holding the raw tables")
    parser.add_argument("--output", required=True, help="folder for the star tables")
    parser.add_argument("--master", default=None, help="Spark master; the cluster's by default")
    args = parser.parse_args(argv)
    spark = build_session(args.master, "lake-music-star")
    log = read_table(spark, args.input, "listen_events", schemas.LISTEN_EVENTS)
    catalog = read_table(spark, args.input, "song_catalog", schemas.SONG_CATALOG)
    return build_lake_star(spark, log, catalog, args.output)


if __name__ == "__main__":
    for name, path in main().items():
        print(name, path)
