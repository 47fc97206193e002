"""Comparing the columns of every Parquet file in a folder with a declared table.

Spark takes a folder's schema from one file and reads the others by it, so a
column that was renamed in a single file comes back as nulls and a changed type
fails in the middle of a load. Here each file's footer is looked at first, and
only partitions whose files all fit are loaded.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.operators.loads import publish

#: Footers that are read at the same time.
READERS = 16


class FileColumns(NamedTuple):
    """A file, its columns and how they differ from the declared ones."""
    path: str
    schema: T.StructType
    missing: list[str]
    unknown: list[str]
    retyped: list[str]

    def fits(self) -> bool:
        return not (self.missing or self.unknown or self.retyped)


def compare(path: str, found: T.StructType, declared: T.StructType) -> FileColumns:
    """Names are compared exactly; order and nullability don't matter."""
    has = {f.name: f.dataType.simpleString() for f in found}
    wants = {f.name: f.dataType.simpleString() for f in declared}
    return FileColumns(path, found, sorted(wants.keys() - has), sorted(has.keys() - wants),
                       sorted(c for c in wants.keys() & has if wants[c] != has[c]))


def file_columns(spark: SparkSession, root: str, declared: T.StructType) -> list[FileColumns]:
    """Every Parquet file at any depth below ``root``. Only footers are read."""
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(root).select("path"))
    with ThreadPoolExecutor(READERS) as pool:
        return list(pool.map(
            lambda r: compare(r.path, spark.read.parquet(r.path).schema, declared), found.collect()))


def load_fitting(spark: SparkSession, root: str, partition: str, declared: T.StructType,
                 table: str, location: str) -> DataFrame:
    """Load the partitions below ``root`` whose files all fit into the catalogue
    table ``table`` and copy the others, with the columns that they have, to
    ``<location>/quarantine``.

    Returns a row per partition: its value, ``rows``, the columns that are
    ``missing, unknown`` and ``retyped`` in any of its files, and whether it was
    ``loaded``. ``<location>/deviations`` names each file that deviates.
    """
    files: dict[str, list[FileColumns]] = {}
    for f in file_columns(spark, root, declared):
        files.setdefault(unquote(f.path.split(f"/{partition}=")[1].split("/")[0]), []).append(f)
    good = [f.path for own in files.values() if all(f.fits() for f in own) for f in own]
    rows = spark.read.schema(declared).parquet(*good) if good else spark.createDataFrame([], declared)
    publish(rows, table, f"{location}/loaded")
    for value, own in files.items():
        if all(f.fits() for f in own):
            continue
        forms: dict[str, list[FileColumns]] = {}
        for f in own:
            forms.setdefault(f.schema.json(), []).append(f)
        for i, alike in enumerate(forms.values()):
            spark.read.schema(alike[0].schema).parquet(*[f.path for f in alike]).write.parquet(
                f"{location}/quarantine/{partition}={value}/form={i}")
    lists = "missing array<string>, unknown array<string>, retyped array<string>"
    spark.createDataFrame([(f.path, f.missing, f.unknown, f.retyped) for own in files.values()
                           for f in own if not f.fits()],
                          f"file string, {lists}").write.parquet(f"{location}/deviations")
    verdicts = [(value, *[sorted({c for f in own for c in getattr(f, kind)})
                          for kind in ("missing", "unknown", "retyped")],
                 all(f.fits() for f in own)) for value, own in files.items()]
    counts = (spark.read.schema(f"{partition} string").parquet(root)
              .groupBy(partition).agg(F.count("*").alias("rows")))
    judged = spark.createDataFrame(verdicts, f"{partition} string, {lists}, loaded boolean")
    return counts.join(judged, partition).select(partition, "rows", "missing", "unknown", "retyped",
                                                 "loaded")
