"""Projections, filters and cleaning of raw columns."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project(df: DataFrame, columns: Sequence, rename: Mapping[str, str] | None = None) -> DataFrame:
    """Select columns or expressions, then rename some of them."""
    out = df.select(*columns)
    return out.withColumnsRenamed(dict(rename)) if rename else out


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows of a projection; NULL equals NULL."""
    return (df.select(*columns) if columns else df).distinct()


def drop_missing(df: DataFrame, columns: Sequence[str], blank: bool = True) -> DataFrame:
    """Drop rows with a NULL in any of ``columns``, and with ``blank`` also
    those holding an empty string there."""
    out = df.dropna(subset=list(columns))
    if blank:
        for c in columns:
            out = out.where(F.col(c).cast("string") != "")
    return out


def cast_columns(df: DataFrame, types: Mapping[str, str], strict: bool = True) -> DataFrame:
    """Convert columns to the given types.

    ``strict`` fails the job on a value that does not convert; otherwise such
    values become NULL.
    """
    return df.withColumns(
        {c: (F.col(c).cast(t) if strict else F.col(c).try_cast(t)) for c, t in types.items()}
    )


def nan_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """NaN in floating-point columns becomes NULL, as a missing value should."""
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    targets = [c for c in (columns or floating) if c in floating]
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in targets})


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill NULL (and NaN) values with constants."""
    return nan_to_null(df, values.keys()).fillna(dict(values))


def exact_median(df: DataFrame, column: str, ranges: int = 1000, few: int = 100_000) -> float | None:
    """Median of a number column's present values; the mean of the two middle
    ones for an even count, None without any.

    Values are counted by range, and only the range that holds the middle is
    looked at again, in finer ranges, until it has at most ``few`` rows.  So no
    task ever holds all distinct values, as a one-step exact median would.
    """
    value = F.col(column).cast("double")
    rows = nan_to_null(df.select(value.alias("v")), ["v"]).where("v IS NOT NULL")
    count, low, high = rows.agg(F.count("v"), F.min("v"), F.max("v")).first()
    if not count:
        return None
    first, second, inside = (count - 1) // 2, count // 2, count  # places of the middle values in the current range
    while low < high and inside > few:
        share = F.nanvl((F.col("v") - low) / (high - low), F.lit(0.5))
        number = F.when(F.col("v") == low, 0).when(F.col("v") == high, ranges).otherwise(F.least(F.floor(share * ranges), F.lit(ranges - 1)))
        found = rows.where(F.col("v").between(low, high)).groupBy(number.alias("range")) \
            .agg(F.count("v").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")).orderBy("low").collect()
        before = 0
        for place, part in enumerate(found):
            if first < before + part["n"]:
                break
            before += part["n"]
        if second >= before + part["n"]:  # the middle values lie in neighbouring ranges
            return (part["high"] + found[place + 1]["low"]) / 2
        low, high, inside = part["low"], part["high"], part["n"]
        first, second = first - before, second - before
    if low == high:
        return low
    middle = rows.where(F.col("v").between(low, high)).orderBy("v").offset(first).limit(second - first + 1).collect()
    return sum(r["v"] for r in middle) / len(middle)


def impute_median(df: DataFrame, column: str, approximate: bool = False) -> DataFrame:
    """Fill a column's missing values with the median of its present values,
    exact (see ``exact_median``) or approximate."""
    clean = nan_to_null(df, [column])
    if approximate:
        median = clean.agg(F.percentile_approx(column, 0.5).cast("double").alias("__median")).scalar()
    else:
        median = F.lit(exact_median(clean, column)).cast("double")
    return clean.withColumn(column, F.coalesce(F.col(column), median))


def recode_unknown(df: DataFrame, column: str, valid: DataFrame, code_column: str = "code", other: str = "99") -> DataFrame:
    """Values of ``column`` missing from the code table ``valid`` become
    ``other``; NULL stays NULL.

    ``valid`` is a code table of bounded size, so it is broadcast.
    """
    codes = valid.select(F.col(code_column).alias("__code")).distinct()
    return (
        df.join(F.broadcast(codes), F.col(column) == F.col("__code"), "left")
        .withColumn(
            column,
            F.when(F.col(column).isNull(), F.lit(None).cast("string"))
            .when(F.col("__code").isNull(), F.lit(other))
            .otherwise(F.col(column)),
        )
        .drop("__code")
    )


def normalize_names(df: DataFrame) -> DataFrame:
    """Lower-case column names; spaces, '-' and '/' become '_'."""
    return df.toDF(*[re.sub(r"[ \-/]", "_", c.lower()) for c in df.columns])


def contains_ci(df: DataFrame, column: str, needle: str) -> DataFrame:
    """Rows whose ``column`` contains ``needle``, ignoring case."""
    return df.where(F.lower(F.col(column)).contains(F.lower(F.lit(needle))))


def filter_rows(df: DataFrame, condition: Column | str) -> DataFrame:
    """Rows meeting a condition, given as a Column or SQL text."""
    return df.where(condition)


def stamp_load_dates(df: DataFrame, as_of: str | None = None, start: str = "start_date",
                     end: str = "end_date") -> DataFrame:
    """Set both validity columns to the load date (``as_of`` as ``yyyy-MM-dd``,
    today by default).  No history is kept: a reload restamps every row."""
    day = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    return df.withColumns({start: day, end: day})
