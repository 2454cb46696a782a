"""As-of join: what held at the time of each row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DAY_MS = 86_400_000


def as_of_join(left: DataFrame, right: DataFrame, keys: Sequence[str], order: Sequence[str], take: Sequence[str],
               same_time: bool = True, width: int = DAY_MS) -> DataFrame:
    """Add to each row of ``left`` the columns ``take`` of the latest row of
    ``right`` with the same keys that came before it.

    Both sides hold ``keys`` and ``order``; the first column of ``order`` is a
    number that grows with time, the others settle the order within one moment.
    With ``same_time`` a row of ``right`` at exactly the same place counts as
    before.  Of several rows at one place the greatest values of ``take`` hold.
    Rows without an earlier one, or with a NULL key, get NULLs.

    Both sides are merged in time order and the last value is carried on, so
    there is no range join.  Each key's timeline is cut into stretches of
    ``width``, and what held at the end of one opens the next: a key with very
    many rows is spread over as many tasks as it has stretches.
    """
    places = [f"order{i}" for i in range(len(order))]
    names = [f"key{i}" for i in range(len(keys))]

    def side(rows: DataFrame, row, value, turn: int) -> DataFrame:
        return rows.select(row.alias("row"), value.alias("value"), F.lit(turn).alias("turn"),
                           *[F.col(k).alias(n) for k, n in zip(keys, names)], *[F.col(o).alias(p) for o, p in zip(order, places)],
                           F.floor(F.col(order[0]) / width).alias("stretch"))

    row_type, value_type = left.select(F.struct("*").alias("x")).schema["x"].dataType, right.select(F.struct(*take).alias("x")).schema["x"].dataType
    known = right.dropna(subset=[*keys, order[0]])
    merged = side(left, F.struct("*"), F.lit(None).cast(value_type), 1 if same_time else 0) \
        .unionByName(side(known, F.lit(None).cast(row_type), F.struct(*take), 0 if same_time else 1))
    last = F.max(F.when(F.col("value").isNotNull(), F.struct(*places, "value")))["value"]
    before = Window.partitionBy(*names).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    opening = merged.groupBy(*names, "stretch").agg(last.alias("value")) \
        .withColumn("value", F.last("value", ignorenulls=True).over(before)).where("value IS NOT NULL")
    # Opening rows have no place, so they sort before all others of their stretch.
    merged = merged.unionByName(opening.withColumn("turn", F.lit(0)), allowMissingColumns=True)
    so_far = Window.partitionBy(*names, "stretch").orderBy(*places, "turn", "value").rowsBetween(Window.unboundedPreceding, 0)
    return merged.withColumn("held", F.last("value", ignorenulls=True).over(so_far)).where("row IS NOT NULL") \
        .select("row.*", *[F.col("held")[t].alias(t) for t in take])
