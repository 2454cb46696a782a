"""Aggregations; every one is a partial (map-side) aggregate before its shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: its name and row count."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_range(df: DataFrame, column: str) -> DataFrame:
    return df.agg(F.min(column).alias("min"), F.max(column).alias("max"))


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each column,
    in one pass and typed (``DataFrame.describe`` returns strings)."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__stddev"), F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"{c}__count").alias("count"), F.col(f"{c}__mean").alias("mean"),
                 F.col(f"{c}__stddev").alias("stddev"), F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
        for c in columns
    ])
    return wide.select(F.inline(rows))


def count_by(df: DataFrame, keys: Sequence, column: str | None = None, name: str = "count") -> DataFrame:
    """Grouped COUNT(*), or COUNT(column), which skips NULLs."""
    measure = F.count(F.lit(1)) if column is None else F.count(column)
    return df.groupBy(*keys).agg(measure.alias(name))


def sum_by(df: DataFrame, keys: Sequence, measure: Column | str, name: str = "total") -> DataFrame:
    return df.groupBy(*keys).agg(F.sum(measure).alias(name))


def count_distinct_by(df: DataFrame, column: str, keys: Sequence = (), name: str = "distinct_count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count_distinct(column).alias(name))


def share_of_total(df: DataFrame, keys: Sequence[str], count_name: str = "count", share_name: str = "share") -> DataFrame:
    """Group counts divided by the overall count.

    The total is the sum of the grouped counts, a one-row aggregate of the
    grouped result used as a scalar subquery: Spark computes it once and
    hands the value to every task.  No window without keys runs, so no
    single task ever holds all groups.
    """
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    total = grouped.agg(F.sum(count_name).alias("__total")).scalar()
    return grouped.withColumn(share_name, F.col(count_name) / total)


def avg_group_size(df: DataFrame, keys: Sequence, having_more_than: int | None = None) -> DataFrame:
    """Mean of per-group row counts, optionally only over groups with more
    than ``having_more_than`` rows.  Returns (groups, avg_size)."""
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    if having_more_than is not None:
        sizes = sizes.where(F.col("__n") > having_more_than)
    return sizes.agg(F.count(F.lit(1)).alias("groups"), F.avg("__n").alias("avg_size"))


def pivot_wide(df: DataFrame, index: Sequence[str], column: str, value: str, values: Sequence[str] | None = None,
               fill=0) -> DataFrame:
    """Long to wide; repeated cells are averaged and absent cells filled.

    Passing ``values`` avoids the extra job Spark runs to find them.
    """
    grouped = df.groupBy(*index)
    pivoted = (grouped.pivot(column, list(values)) if values is not None else grouped.pivot(column)).avg(value)
    cells = [c for c in pivoted.columns if c not in index]
    return pivoted.fillna(fill, subset=cells) if fill is not None else pivoted


def group_facts(df: DataFrame, group_column: str, fact_column: str) -> DataFrame:
    """Minimum, maximum and mean of one measure per key."""
    return df.groupBy(group_column).agg(F.min(fact_column).alias(f"min_{fact_column}"),
                                        F.max(fact_column).alias(f"max_{fact_column}"),
                                        F.avg(fact_column).alias(f"avg_{fact_column}"))
