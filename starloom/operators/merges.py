"""Keyed merges: insert-or-ignore, upserts, delta loads and surrogate keys.

Arrival order is explicit: every merge takes the columns that order rows, and
stored rows always rank before a new batch.  Each "first" or "last" row per
key is a ``min_by``/``max_by`` aggregate, which Spark computes partially on
the map side, so a key holding a third of all rows is reduced before the
shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _pick(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], last: bool) -> DataFrame:
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    pick = F.max_by if last else F.min_by
    agg = pick(F.struct(*others), F.struct(*order_by)).alias("__row")
    return df.groupBy(*keys).agg(agg).select(*keys, *[F.col(f"__row.{c}").alias(c) for c in others])


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """The first row per key in ``order_by`` order (any one of tied rows)."""
    return _pick(df, keys, order_by, last=False).select(*df.columns)


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """The last row per key in ``order_by`` order (any one of tied rows)."""
    return _pick(df, keys, order_by, last=True).select(*df.columns)


def insert_ignore(target: DataFrame, batch: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """``INSERT ... ON CONFLICT DO NOTHING``: stored rows win, then the first
    arrival per key of the batch.  ``target`` must already be unique on
    ``keys``; ``order_by`` orders the batch's arrivals."""
    cols = target.columns
    first_new = _pick(batch, keys, order_by, last=False).select(*cols)
    fresh = first_new.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(fresh.select(*cols))


def upsert_columns(target: DataFrame, batch: DataFrame, keys: Sequence[str], update: Sequence[str],
                   order_by: Sequence[str]) -> DataFrame:
    """``INSERT ... ON CONFLICT DO UPDATE SET update``: the listed columns
    take the last arriving value, all other columns keep the first.

    Stored rows arrive before the batch; ``order_by`` orders the batch.
    """
    cols = target.columns
    keep = [c for c in cols if c not in keys and c not in update]
    both = target.select(*cols, F.lit(0).alias("__src"), *[F.lit(None).cast(batch.schema[c].dataType).alias(f"__o{i}")
                                                            for i, c in enumerate(order_by)])
    both = both.unionByName(batch.select(*cols, F.lit(1).alias("__src"),
                                         *[F.col(c).alias(f"__o{i}") for i, c in enumerate(order_by)]))
    order = F.struct("__src", *[f"__o{i}" for i in range(len(order_by))])
    aggs = []
    if keep:
        aggs.append(F.min_by(F.struct(*keep), order).alias("__first"))
    if update:
        aggs.append(F.max_by(F.struct(*update), order).alias("__last"))
    merged = both.groupBy(*keys).agg(*aggs)
    return merged.select(*keys, *[F.col(f"__first.{c}").alias(c) for c in keep],
                         *[F.col(f"__last.{c}").alias(c) for c in update]).select(*cols)


def insert_missing(target: DataFrame, batch: DataFrame, keys: Sequence[str], distinct: bool = True) -> DataFrame:
    """Delta load: add (distinct) batch rows whose key is not stored.

    Two different new rows with one key both land; stored rows never change.
    """
    new = batch.select(*target.columns)
    if distinct:
        new = new.distinct()
    return target.unionByName(new.join(target.select(*keys).distinct(), list(keys), "left_anti"))


def upsert_last(target: DataFrame, batch: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Last write wins per key; stored rows count as written before the batch."""
    cols = target.columns
    both = target.withColumn("__src", F.lit(0)).unionByName(batch.select(*cols).withColumn("__src", F.lit(1)))
    return _pick(both, keys, ["__src", *order_by], last=True).select(*cols)


def surrogate_key(df: DataFrame, name: str, order_by: Sequence[str] | None = None, start: int = 1) -> DataFrame:
    """Add a unique integer key.

    Without ``order_by`` the key is ``monotonically_increasing_id`` (unique,
    sparse).  With it, keys are dense and follow the order: rows are range
    partitioned and sorted, the sorted frame is checkpointed so a lost task
    recomputes the same numbering, and each partition adds the row count of
    the partitions before it (a table with one row per partition).
    """
    if not order_by:
        return df.withColumn(name, F.monotonically_increasing_id() + F.lit(start))
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ordered = (df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
               .withColumn("__mid", F.monotonically_increasing_id()))
    ordered = ordered.checkpoint(eager=True)
    with_pid = ordered.withColumn("__pid", F.shiftright("__mid", 33))
    sizes = with_pid.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: a proven size bound for the window and broadcast.
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__pid", F.sum("__n").over(before).alias("__off"))
    keyed = with_pid.join(F.broadcast(offsets), "__pid", "left")
    local = F.col("__mid") - F.shiftleft(F.col("__pid"), 33)
    return keyed.withColumn(name, F.coalesce(F.col("__off"), F.lit(0)) + local + F.lit(start)).drop(
        "__mid", "__pid", "__off")
