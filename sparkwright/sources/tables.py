"""Loading named Parquet tables from a folder.

Timestamps stored without a zone are read as UTC instants (``timestamp``), so
every job works in one time type. Reading through a schema, rather than
casting afterwards, keeps filters on those columns pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _as_instants(schema: T.StructType) -> T.StructType:
    fields = []
    for f in schema.fields:
        dtype = T.TimestampType() if isinstance(f.dataType, T.TimestampNTZType) else f.dataType
        fields.append(T.StructField(f.name, dtype, f.nullable))
    return T.StructType(fields)


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` under ``root``; an explicit schema wins over the file's.

    The jobs define hours, days and months in UTC, so reading pins the
    session time zone to UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    path = table_path(root, name)
    if schema is None:
        schema = _as_instants(spark.read.parquet(path).schema)
    return spark.read.schema(schema).parquet(path)


def read_tables(spark: SparkSession, root: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}
