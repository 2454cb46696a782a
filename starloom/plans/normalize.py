"""Normal forms: splitting a flat table into parent and child tables, and
moving repeated attributes to a keyed lookup.

Lookup keys are dense integers assigned in the order of the attribute
values, so they are repeatable for the same input.  Joining the pieces back
on the key, with NULL equal to NULL in the attributes, restores the distinct
rows of the flat table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.dependencies import find_dependencies, join_split, split_plan
from starloom.operators.merges import surrogate_key
from starloom.operators.quality import DataQualityError
from starloom.plans import plays as P
from starloom.session import ensure_checkpoint_dir, new_run_dir, new_version


def extract_dimension(df: DataFrame, columns: Sequence[str], key: str) -> tuple[DataFrame, DataFrame]:
    """Move ``columns`` to a lookup with one row per distinct value tuple and
    a bigint ``key``; return (rest with the key, lookup).

    The lookup is joined back with NULL-safe equality on every attribute, so
    tuples holding NULLs keep their key.  The lookup grows with the number
    of distinct tuples, so Spark chooses the join strategy by its size.
    """
    ensure_checkpoint_dir(df.sparkSession)
    lookup = surrogate_key(df.select(*columns).distinct(), key, order_by=list(columns))
    cond = None
    for c in columns:
        part = df[c].eqNullSafe(lookup[c])
        cond = part if cond is None else cond & part
    rest = [c for c in df.columns if c not in columns]
    joined = df.join(lookup, cond, "inner").select(*[df[c] for c in rest], lookup[key])
    return joined, lookup.select(key, *columns)


def split_by_dependencies(rows: DataFrame, target: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Find which columns of ``rows`` determine which others, and write its
    distinct rows as tables split along such dependencies.

    Returns the minimal dependencies and the tables by name: ``rest`` and one
    ``by_<key>`` for each determinant, with what it fixes.  The load fails if
    joining them doesn't give the distinct rows back.
    """
    spark = rows.sparkSession
    found = find_dependencies(rows)
    report = spark.createDataFrame([(",".join(sorted(d.determinant)), d.dependent, d.values) for d in found],
                                   "determinant string, dependent string, determinant_values long")
    distinct, parts, tables = rows.distinct(), [], {}
    for key, columns in split_plan(rows.columns, distinct.count(), found):
        name = "by_" + "_".join(key) if key else "rest"
        rows.select(*key, *columns).distinct().write.parquet(f"{target}/{name}")
        tables[name] = spark.read.parquet(f"{target}/{name}")
        parts.append((key, tables[name]))
    restored = join_split(parts).select(*rows.columns)
    if restored.exceptAll(distinct).limit(1).count() or distinct.exceptAll(restored).limit(1).count():
        raise DataQualityError(f"the tables below {target} don't join back to the rows they come from")
    return report, tables


def run_catalog_dependencies(spark: SparkSession, source: str) -> DataFrame:
    return split_by_dependencies(P.load_catalog(spark, source), new_run_dir(spark, "catalog_dependencies"))[0]


ARTIST_COLUMNS = ["artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude"]


def normalize_catalog(catalog: DataFrame, target: str) -> dict[str, DataFrame]:
    """Split the flat song catalog into songs and an artist lookup, write
    both as a new version below ``target`` and return them read back."""
    spark, target = catalog.sparkSession, new_version(target)
    flat = catalog.select("song_id", "title", "year", "duration", *ARTIST_COLUMNS)
    songs, artists = extract_dimension(flat, ARTIST_COLUMNS, "artist_key")
    artists.write.mode("errorifexists").parquet(f"{target}/artists")
    songs.select("song_id", "title", "artist_key", "year", "duration").distinct() \
        .write.mode("errorifexists").parquet(f"{target}/songs")
    return {"songs": spark.read.parquet(f"{target}/songs"), "artists": spark.read.parquet(f"{target}/artists")}


SESSION_COLUMNS = ["sessionId", "userId", "firstName", "lastName", "gender", "registration", "location", "userAgent"]


def normalize_events(log: DataFrame, target: str) -> dict[str, DataFrame]:
    """Second normal form of the play log: what holds for a whole session
    moves to a parent table, one row per distinct tuple; each event keeps the
    parent's key.  Both tables are written as a new version below ``target``
    and read back."""
    spark, target = log.sparkSession, new_version(target)
    events, sessions = extract_dimension(P.events(log), SESSION_COLUMNS, "session_key")
    sessions.write.parquet(f"{target}/sessions")
    events.select("session_key", F.col("itemInSession").alias("item_in_session"), "ts", "page", "auth", "method", "status",
                  "level", "song", "artist", "length").write.parquet(f"{target}/events")
    return {"sessions": spark.read.parquet(f"{target}/sessions"), "events": spark.read.parquet(f"{target}/events")}


def run_event_log_normalize(spark: SparkSession, source: str) -> DataFrame:
    return normalize_events(P.load_log(spark, source), new_run_dir(spark, "event_log_normalize"))["events"]


def run_catalog_normalize(spark: SparkSession, source: str) -> DataFrame:
    return normalize_catalog(P.load_catalog(spark, source), new_run_dir(spark, "catalog_normalize"))["songs"]
