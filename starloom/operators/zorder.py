"""One stored table that serves searches by either of two keys.

Sorting by one key helps only searches on that key.  Here both keys are cut into
ranges that hold equally many rows, and rows are stored along a Z-order curve
over the range numbers, whose bits alternate between the keys.  Any stretch of
the curve is narrow in both keys, so Parquet's minimum and maximum values rule
out most of the table whichever key is searched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Each key is cut into this many ranges, as a power of two.
RANGE_BITS = 6


def range_number(key: str, bounds: Sequence, low: int = 0) -> Column:
    """How many of the sorted ``bounds`` lie at or below the key's value, by
    halving; 0 for NULL."""
    if not bounds:
        return F.lit(low)
    middle = len(bounds) // 2
    return F.when(F.col(key) >= F.lit(bounds[middle]), range_number(key, bounds[middle + 1:], low + middle + 1)) \
        .otherwise(range_number(key, bounds[:middle], low))


def curve_place(numbers: Sequence[Column]) -> Column:
    """The numbers' bits in turn, from the highest on."""
    place = F.lit(0)
    for bit in range(RANGE_BITS):
        for turn, number in enumerate(numbers):
            place = place + F.shiftleft(F.shiftright(number, bit).bitwiseAND(1), bit * len(numbers) + len(numbers) - 1 - turn)
    return place


def write_z_order(rows: DataFrame, path: str, keys: Sequence[str], least_parts: int = 128, rows_per_part: int = 1_000_000) -> DataFrame:
    """Write ``rows`` to ``path`` along the curve over ``keys`` (numbers, dates
    or times) and return them read back; content and columns stay the same."""
    shares = [i / 2**RANGE_BITS for i in range(1, 2**RANGE_BITS)]
    numeric = {key: F.col(key).cast("timestamp").cast("double") if "time" in kind or kind == "date" else F.col(key).cast("double")
               for key, kind in rows.select(*keys).dtypes}
    found = rows.agg(F.count(F.lit(1)), *[F.percentile_approx(column, shares, 10_000) for column in numeric.values()]).first()
    helpers = [f"range{i}{'_' * max(map(len, rows.columns))}" for i in range(len(keys))]
    placed = rows.select("*", *[column.alias(name) for name, column in zip(helpers, numeric.values())])
    place = curve_place([range_number(name, sorted(set(bounds or ()))) for name, bounds in zip(helpers, found[1:])])
    parts = max(least_parts, -(-found[0] // rows_per_part))
    placed.repartitionByRange(parts, place, *keys).sortWithinPartitions(place, *keys).select(*rows.columns).write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def part_ranges(stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per file: its number of rows, and each key's least and greatest
    value as ``<key>_low`` and ``<key>_high``."""
    ends = [end for key in keys for end in (F.min(key).alias(f"{key}_low"), F.max(key).alias(f"{key}_high"))]
    return stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("rows"), *ends)
