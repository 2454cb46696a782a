"""Append-only table store for loads that must survive a stop.

Plain Parquet cannot be updated in place, and a table cannot be overwritten
while it is being read.  The store therefore never rewrites data: every load
step writes new folders ``<table>/step=<n>/attempt=<id>``, and a step counts
only once its commit record ``_commits/step=<n>/attempt=<id>`` exists.  A
stopped run leaves folders without a commit record; they are ignored, and
the step is done again under a new attempt id.  Nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([T.StructField("step", T.IntegerType()), T.StructField("attempt", T.StringType()),
                              T.StructField("files", T.ArrayType(T.DateType()))])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


class StepStore:
    """Tables built up by numbered load steps under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def commits(self) -> DataFrame:
        """One row per committed step: step, attempt and the files it loaded."""
        path = f"{self.root}/_commits"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(path)

    def committed_steps(self) -> list[tuple[int, str]]:
        """(step, attempt) of committed steps; one row per step, so this is
        bounded by the number of steps, not by the data."""
        return sorted((r.step, r.attempt) for r in self.commits().select("step", "attempt").collect())

    def new_attempt(self) -> str:
        return uuid.uuid4().hex

    def write(self, table: str, step: int, attempt: str, df: DataFrame) -> None:
        df.write.mode("errorifexists").parquet(f"{self.root}/{table}/step={step}/attempt={attempt}")

    def commit(self, step: int, attempt: str, files) -> None:
        record = self.spark.createDataFrame([(step, attempt, list(files))], COMMIT_SCHEMA)
        record.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/_commits/step={step}/attempt={attempt}")

    def read(self, table: str, schema: T.StructType, upto: int | None = None, latest_only: bool = False) -> DataFrame:
        """Rows of ``table`` from committed steps (up to ``upto``).

        ``latest_only`` reads only the newest committed step's rows, for
        tables that each step rewrites whole.
        """
        steps = [(s, a) for s, a in self.committed_steps() if upto is None or s <= upto]
        if latest_only:
            steps = steps[-1:]
        paths = [f"{self.root}/{table}/step={s}/attempt={a}" for s, a in steps
                 if path_exists(self.spark, f"{self.root}/{table}/step={s}/attempt={a}")]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths).select(*[F.col(f.name) for f in schema.fields])
