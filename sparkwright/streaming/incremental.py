"""Incremental loads with Structured Streaming.

The play fact is loaded from newly arrived log files: a file stream with an
explicit schema, joined to the static catalogue, appended to a Parquet sink.
The checkpoint records which files and batches are done, so a restart
resumes without loss or repeats and a rerun with no new files adds nothing.
``availableNow`` processes everything present, then stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright import schemas
from sparkwright.functions.scalars import epoch_ms_to_timestamp


def matched_plays(stream: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays joined to distinct catalogue records on exact title, artist and
    duration; every streamed copy yields its own rows."""
    songs = catalog.select("song_id", "artist_id", "title", "artist_name", "duration").distinct()
    plays = stream.filter(F.col("page") == "NextSong")
    joined = plays.join(songs, (F.col("song") == F.col("title"))
                        & (F.col("artist") == F.col("artist_name"))
                        & (F.col("length") == F.col("duration")))
    return joined.select(epoch_ms_to_timestamp("ts").alias("start_time"),
                         F.col("userId").alias("user_id"), "level", "song_id", "artist_id",
                         F.col("sessionId").alias("session_id"), "location",
                         F.col("userAgent").alias("user_agent"))


def incremental_play_load(spark: SparkSession, source: str, catalog: DataFrame, sink: str,
                          checkpoint: str, file_pattern: str | None = None,
                          max_files_per_trigger: int | None = 1000,
                          fmt: str = "parquet") -> str:
    """Process every log file in folder ``source`` (optionally only names
    matching ``file_pattern``) not yet recorded in ``checkpoint`` and append
    the matched plays to ``sink``; returns ``sink``.

    A large backlog is taken ``max_files_per_trigger`` files per micro-batch,
    each committed to the checkpoint as it finishes, so a failure redoes at
    most one batch.
    """
    reader = spark.readStream.schema(schemas.LISTEN_EVENTS).format(fmt)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.load(source)
    query = (matched_plays(stream, catalog).writeStream.format("parquet")
             .outputMode("append").option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(sink))
    query.awaitTermination()
    return sink
