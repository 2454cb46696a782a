"""Data-quality checks.

Every check returns rows ``(check, table, observed, expected, passed)``; a
table's checks are computed in one aggregate pass.  ``gate`` collects the
report -- one row per check, a size fixed by the caller -- and raises when
any check failed, after the report has been written or shown.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

CHECK_COLUMNS = ["check", "table", "observed", "expected", "passed"]


class DataQualityError(RuntimeError):
    """Raised by ``gate``; ``failed`` holds the failing check rows."""

    def __init__(self, failed):
        self.failed = failed
        super().__init__("data-quality checks failed: " + "; ".join(
            f"{r['check']} on {r['table']}: observed {r['observed']}, expected {r['expected']}" for r in failed))


def _row(check: str, table: str, observed: Column, expected: int, at_least: bool = False) -> Column:
    obs = observed.cast("bigint")
    passed = (obs >= F.lit(expected)) if at_least else (obs == F.lit(expected))
    return F.struct(F.lit(check).alias("check"), F.lit(table).alias("table"), obs.alias("observed"),
                    F.lit(expected).cast("bigint").alias("expected"), F.coalesce(passed, F.lit(False)).alias("passed"))


def table_checks(df: DataFrame, table: str, checks: Mapping[str, tuple[Column, int, bool]]) -> DataFrame:
    """Several checks over one table in a single pass.

    ``checks`` maps a check name to (aggregate, expected, at_least).
    """
    rows = [_row(name, table, agg, exp, at_least) for name, (agg, exp, at_least) in checks.items()]
    return df.agg(F.array(*rows).alias("r")).select(F.inline("r"))


def check_has_rows(df: DataFrame, table: str, minimum: int = 1) -> DataFrame:
    """Fails on a table with fewer than ``minimum`` rows; reports the count."""
    return table_checks(df, table, {"has_rows": (F.count(F.lit(1)), minimum, True)})


def check_not_null(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Required columns hold no NULL (one row per column, one pass)."""
    return table_checks(df, table, {f"not_null_{c}": (F.count_if(F.col(c).isNull()), 0, False) for c in columns})


def check_primary_key(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """A simple or compound key is unique and holds no NULL.

    Observed is the number of rows that break it: rows with a NULL key part
    plus rows beyond the first of each repeated key.
    """
    null_key = F.greatest(*[F.col(k).isNull().cast("int") for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNull().cast("int")
    present = df.where(null_key == 0)
    dups = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("d"))
    nulls = df.agg(F.count_if(null_key == 1).alias("z"))
    return dups.select(F.inline(F.array(_row("primary_key", table, F.col("d") + nulls.scalar(), 0))))


def check_foreign_key(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str, table: str) -> DataFrame:
    """Every non-NULL child key has a parent row; observed counts orphans."""
    orphans = (child.where(F.col(child_key).isNotNull()).select(F.col(child_key).alias("__k"))
               .join(parent.select(F.col(parent_key).alias("__k")).distinct(), "__k", "left_anti"))
    return table_checks(orphans, table, {"foreign_key": (F.count(F.lit(1)), 0, False)})


def check_types(df: DataFrame, table: str, spec: Mapping[str, str], lengths: Mapping[str, int] | None = None) -> DataFrame:
    """Values fit the declared type (``try_cast`` succeeds) and text fits
    its maximum length."""
    checks = {}
    for c, t in spec.items():
        checks[f"type_{c}"] = (F.count_if(F.col(c).isNotNull() & F.col(c).try_cast(t).isNull()), 0, False)
    for c, n in (lengths or {}).items():
        checks[f"length_{c}"] = (F.count_if(F.length(F.col(c)) > n), 0, False)
    return table_checks(df, table, checks)


def check_expected(df_values: Mapping[str, tuple[DataFrame, object]]) -> DataFrame:
    """Each query's first cell must equal its expected value: text, a number
    or NULL.  Numbers compare by value and never equal text.  A query without
    rows fails.  Observed and expected are reported as text."""
    parts = []
    for name, (frame, expected) in df_values.items():
        frame = frame.toDF(*[f"c{at}" for at in range(len(frame.columns))])
        value = F.col("c0")
        is_number = isinstance(expected, (int, float, Decimal)) and not isinstance(expected, bool)
        gives_number = isinstance(frame.schema[0].dataType, NumericType)
        if expected is None:
            equal = value.isNull()
        elif is_number != gives_number:
            equal = F.lit(False)
        else:
            equal = value.eqNullSafe(F.lit(expected)) if is_number else value.cast("string").eqNullSafe(F.lit(str(expected)))
        parts.append(frame.limit(1).agg(F.first(value.cast("string")).alias("observed"), F.first(equal).alias("equal")).select(
            F.lit(name).alias("check"), F.lit(name).alias("table"), "observed",
            F.lit(None if expected is None else str(expected)).cast("string").alias("expected"),
            F.coalesce("equal", F.lit(False)).alias("passed")))
    return union_checks(parts)


def union_checks(parts: Sequence[DataFrame]) -> DataFrame:
    """All checks' rows; counts become text beside checks that report text."""
    if any(dict(p.dtypes)["observed"] == "string" for p in parts):
        parts = [p.withColumns({c: F.col(c).cast("string") for c in ("observed", "expected")}) for p in parts]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*CHECK_COLUMNS)


def gate(report: DataFrame) -> DataFrame:
    """Raise ``DataQualityError`` if any check failed; return the report."""
    failed = [r.asDict() for r in report.where(~F.col("passed")).collect()]
    if failed:
        raise DataQualityError(failed)
    return report


def profile_missing(df: DataFrame, code_tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Share of missing values (NULL or NaN) and of unknown codes per column.

    ``code_tables`` maps a column to a one-column table of its valid codes
    (bounded code books, broadcast).  All shares come from one pass over the
    data after the code lookups.
    """
    code_tables = dict(code_tables or {})
    data = df
    for i, (c, codes) in enumerate(code_tables.items()):
        name = f"__known{i}"
        k = codes.select(F.col(codes.columns[0]).alias(f"__code{i}")).distinct().withColumn(name, F.lit(True))
        data = data.join(F.broadcast(k), F.col(c) == F.col(f"__code{i}"), "left").drop(f"__code{i}")
    aggs = []
    float_cols = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    for c in df.columns:
        missing = F.col(c).isNull() | (F.isnan(F.col(c)) if c in float_cols else F.lit(False))
        aggs.append(F.avg(missing.cast("double")).alias(f"{c}__missing"))
        if c in code_tables:
            i = list(code_tables).index(c)
            unknown = (~missing) & F.col(f"__known{i}").isNull()
            aggs.append(F.avg(unknown.cast("double")).alias(f"{c}__unknown"))
    wide = data.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"{c}__missing").alias("missing_share"),
                              (F.col(f"{c}__unknown") if c in code_tables else F.lit(None).cast("double")).alias("unknown_share"))
                     for c in df.columns])
    return wide.select(F.inline(rows))
