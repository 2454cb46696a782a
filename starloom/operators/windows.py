"""Per-key window computations that stay balanced when one key is hot.

A plain ``Window.partitionBy(user)`` puts every row of a user into one task;
when one user holds a third of a table that task holds a third of the data.
The functions here split each key's timeline into time buckets instead:

1. a partial aggregate counts the flagged rows per (key, bucket);
2. a window over those counts (at most span / bucket_width rows per key, a
   bound set by the time range, not by the row count) gives each bucket the
   total of the buckets after it;
3. a window per (key, bucket) adds the count inside the bucket.

Steps 1 and 3 share one hash partitioning on (key, bucket), so the big side is
shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

HOUR_MS = 3_600_000


def suffix_count(df: DataFrame, keys: Sequence[str], time_col: str, flag: Column, out: str,
                 frame: str = "range", tiebreak: Sequence[str] = (), bucket_width: int = HOUR_MS) -> DataFrame:
    """For each row, the number of flagged rows of the same key at or after it.

    The order is ``time_col`` descending (then ``tiebreak`` descending).  With
    ``frame="range"`` rows with equal time share one value and count each
    other; with ``frame="rows"`` the count runs row by row in that order, so
    rows with equal time can differ.  ``time_col`` is a number (epoch ms);
    ``bucket_width`` is in the same unit and only affects balance, not the
    result.
    """
    keys = list(keys)
    bucket = "__bucket"
    tagged = df.withColumn("__flag", flag.cast("long")).withColumn(
        bucket, F.floor(F.col(time_col) / F.lit(bucket_width))
    )
    per_bucket = tagged.groupBy(*keys, bucket).agg(F.sum("__flag").alias("__in_bucket"))
    later = Window.partitionBy(*keys).orderBy(F.col(bucket).desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*keys, bucket, F.coalesce(F.sum("__in_bucket").over(later), F.lit(0)).alias("__offset"))
    order = [F.col(time_col).desc()] + [F.col(c).desc() for c in tiebreak]
    local = Window.partitionBy(*keys, bucket).orderBy(*order)
    local = (local.rangeBetween(Window.unboundedPreceding, Window.currentRow) if frame == "range"
             else local.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = tagged.join(offsets, [*keys, bucket], "inner")
    return joined.withColumn(out, F.sum("__flag").over(local) + F.col("__offset")).drop("__flag", bucket, "__offset")


def latest_value(df: DataFrame, keys: Sequence[str], column: str, order_by: Sequence[str], out: str) -> DataFrame:
    """Put each key's most recent ``column`` value on all of its rows.

    The latest value per key is a partial aggregate (``max_by``), joined back
    on the key; the joined side has one row per key, so a hot key's partition
    can be split by adaptive skew handling.
    """
    latest = df.groupBy(*keys).agg(F.max_by(F.col(column), F.struct(*order_by)).alias(out))
    return df.join(latest, list(keys), "left")


def last_n_per_group(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int) -> DataFrame:
    """Each group's last ``n`` rows in the given order (descending order
    columns pick the latest).  Spark plans a per-partition group limit before
    the shuffle, so at most ``n`` rows per group and task are moved."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n).drop("__rn")


def phase_range(df: DataFrame, keys: Sequence[str], flag: Column, time_col: str, out: str = "phase") -> DataFrame:
    """Number of marker rows at or after each row's time (ties share)."""
    return suffix_count(df, keys, time_col, flag, out, frame="range")


def phase_rows(df: DataFrame, keys: Sequence[str], flag: Column, time_col: str, tiebreak: Sequence[str],
               out: str = "phase") -> DataFrame:
    """The same count over a row-by-row frame with a total order."""
    return suffix_count(df, keys, time_col, flag, out, frame="rows", tiebreak=tiebreak)
