"""Python functions applied to columns: the slow path, kept Arrow-batched.

Built-in ``pyspark.sql.functions`` run inside the JVM's generated code and
are always preferred; these helpers exist for logic Spark has no function
for.  Every helper here moves rows to Python in Arrow batches (Arrow-enabled
scalar UDFs, or pandas UDFs over whole Series), never one pickled row at a
time.  A UDF is opaque to the optimizer: filters on its result are not
pushed into the scan, so filter on plain columns first.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.time import from_epoch_ms


def apply_udf(df: DataFrame, fn: Callable, column: str, out: str, return_type="string") -> DataFrame:
    """Add ``out`` = ``fn(value)`` for each value of ``column``.

    ``fn`` takes and returns plain Python values; NULL inputs reach it as
    ``None``.  The function runs as an Arrow-optimised Python UDF.
    """
    udf = F.udf(fn, return_type, useArrow=True)
    return df.withColumn(out, udf(F.col(column)))


def register_udf(spark: SparkSession, name: str, fn: Callable, return_type="string"):
    """Make ``fn`` callable from SQL as ``name(...)`` in this session."""
    return spark.udf.register(name, F.udf(fn, return_type, useArrow=True))


def apply_map_udf(df: DataFrame, fn: Callable, column: str, out: str) -> DataFrame:
    """Add ``out``: the ``map<string,string>`` that ``fn`` returns for each
    value (a dict; ``None`` gives NULL).  Read single entries with
    ``F.col(out)[key]`` or spread them with ``operators.nested.map_to_columns``."""
    udf = F.udf(fn, T.MapType(T.StringType(), T.StringType()), useArrow=True)
    return df.withColumn(out, udf(F.col(column)))


def map_elements(df: DataFrame, fn: Callable[[pd.Series], pd.Series], column: str, out: str,
                 return_type="string") -> DataFrame:
    """Add ``out`` = ``fn(series)``, a vectorised function over a pandas
    Series of ``column`` values (one Arrow batch at a time).  It must return
    a Series of the same length, e.g. ``lambda s: s.str.lower()``."""
    vectorised = F.pandas_udf(fn, return_type)
    return df.withColumn(out, vectorised(F.col(column)))


def hour_of_day(ts_ms: Column | str) -> Column:
    """UTC hour of an epoch-millisecond value, as the built-in expression a
    Python hour-of-day function should be replaced with."""
    return F.hour(from_epoch_ms(ts_ms, precision="ms"))
