"""User-supplied logic: Python functions per value, structured results, and
functions callable from SQL.

Python functions run as pandas UDFs: values travel between Spark and Python in
Arrow batches, and the function is called once for each value. Every job in this library uses
native expressions instead; these are for callers' own logic.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def apply_scalar(df: DataFrame, col: str, fn: Callable, return_type: T.DataType | str,
                 name: str | None = None) -> DataFrame:
    """Apply ``fn`` to each value of ``col`` (nulls arrive as None/NaN) in
    Arrow batches, with an explicit result type."""
    @F.pandas_udf(return_type)
    def batch(values: pd.Series) -> pd.Series:
        return values.map(fn)
    return df.withColumn(name or col, batch(F.col(col)))


def apply_structured(df: DataFrame, col: str, fn: Callable[[object], dict],
                     schema: T.StructType, name: str) -> DataFrame:
    """Apply ``fn`` returning a dict of fields; the result is a struct column."""
    @F.pandas_udf(schema)
    def batch(values: pd.Series) -> pd.DataFrame:
        rows = [fn(v) or {} for v in values]
        return pd.DataFrame({f.name: [r.get(f.name) for r in rows] for f in schema.fields})
    return df.withColumn(name, batch(F.col(col)))


def register_python(spark: SparkSession, name: str, fn: Callable,
                    return_type: T.DataType | str) -> None:
    """Make a Python scalar function callable from SQL as ``name``."""
    @F.pandas_udf(return_type)
    def batch(values: pd.Series) -> pd.Series:
        return values.map(fn)
    spark.udf.register(name, batch)


def register_sql_function(spark: SparkSession, name: str, params: str, return_type: str,
                          body: str) -> None:
    """A temporary SQL scalar function, e.g. ``params='d DATE'``,
    ``return_type='DATE'``, ``body='last_day(d)'``."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) "
              f"RETURNS {return_type} RETURN {body}")


def register_table_function(spark: SparkSession, name: str, params: str, columns: str,
                            query: str) -> None:
    """A temporary SQL table function: ``columns`` like ``'id BIGINT'``,
    ``query`` a SELECT using the parameters."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) "
              f"RETURNS TABLE ({columns}) RETURN {query}")


def call(name: str, *args: Column) -> Column:
    """A column calling a registered SQL function."""
    return F.call_function(name, *args)
