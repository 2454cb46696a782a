"""Running SQL over frames registered as views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_views(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Register each frame as a temporary view under its keyword and run
    ``query``; the result can in turn be passed as a view."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
