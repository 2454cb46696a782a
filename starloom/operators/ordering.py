"""Sorts, previews and top-k reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def sort_rows(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    return df.orderBy(*order_by)


def preview(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows."""
    return df.limit(n)


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in an order, numbered 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge
    of at most k rows per partition, never a full sort.  The rank is then
    numbered over those k rows only.
    """
    top = df.orderBy(*order_by).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order_by)).cast("int"))


def top_with_ties(df: DataFrame, measure: str) -> DataFrame:
    """Every row whose ``measure`` equals the maximum (a one-row aggregate
    joined back by broadcast)."""
    best = df.agg(F.max(measure).alias("__best"))
    return df.join(F.broadcast(best), F.col(measure) == F.col("__best"), "inner").drop("__best")
