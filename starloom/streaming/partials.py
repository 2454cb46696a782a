"""Per-batch partial aggregates of a stream, with periodic snapshots.

A stream's ``foreachBatch`` writes each micro-batch's partial aggregates to

    <root>/log/group=<g>/batch_id=<n>/attempt=<id>/     (g = n // group_size)

and, after the last batch of every group, the merge of everything up to that
group to

    <root>/snapshot/group=<g>/attempt=<id>/

A folder counts once Spark's ``_SUCCESS`` marker is in it; a failed attempt
leaves a folder without one, which readers skip, and nothing is ever
deleted.  A batch replayed after a failure has the same rows, so any
committed attempt of it is correct, and readers take exactly one.

Readers take the newest committed snapshot and the batches of the groups
after it.  What they list and read is therefore bounded by the group size
and the size of the merged state, not by how long the stream has run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DEFAULT_GROUP_SIZE = 100


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _children(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numbers ``n`` of the sub-folders named ``<prefix>=<n>`` of ``path``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix + "="):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def _committed_attempt(spark: SparkSession, path: str) -> str | None:
    """One committed ``attempt=<id>`` folder under ``path`` (the first by
    name), or None."""
    fs, p = _fs(spark, f"{path}/attempt=*/_SUCCESS")
    found = fs.globStatus(p)
    if not found:
        return None
    return sorted(str(s.getPath().getParent().toString()) for s in found)[0]


class PartialLog:
    """Partial aggregates of one stream under ``root``.

    ``merge`` combines rows of ``schema`` into fewer rows of ``schema`` (a
    grouped aggregate whose functions are associative, such as sum, min and
    max); the reader's answer is ``merge`` over all committed batches.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 merge: Callable[[DataFrame], DataFrame], group_size: int = DEFAULT_GROUP_SIZE,
                 settle: Callable[[DataFrame], tuple[DataFrame, DataFrame]] | None = None):
        """``settle`` optionally splits merged rows at snapshot time into
        (final results that no later batch can change, rows to carry on);
        the final results are kept apart and the snapshot holds only the
        rest, so the snapshot stays as small as the open state."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.merge = merge
        self.group_size = int(group_size)
        self.settle = settle

    def _snapshot(self, before: int | None = None) -> tuple[int, str | None]:
        """(group, committed folder) of the newest committed snapshot, -1
        and None when there is none."""
        for g in reversed(_children(self.spark, f"{self.root}/snapshot", "group")):
            if before is not None and g >= before:
                continue
            attempt = _committed_attempt(self.spark, f"{self.root}/snapshot/group={g}")
            if attempt:
                return g, attempt
        return -1, None

    def _parts(self, after: int, upto: int | None = None) -> list[str]:
        """One committed attempt folder per batch of the groups after
        ``after`` (up to ``upto``); one listing per group."""
        paths = []
        for g in _children(self.spark, f"{self.root}/log", "group"):
            if g <= after or (upto is not None and g > upto):
                continue
            fs, p = _fs(self.spark, f"{self.root}/log/group={g}/batch_id=*/attempt=*/_SUCCESS")
            chosen: dict[str, str] = {}
            for status in fs.globStatus(p) or []:
                attempt = status.getPath().getParent()
                batch = attempt.getParent().getName()
                folder = str(attempt.toString())
                if batch not in chosen or folder < chosen[batch]:
                    chosen[batch] = folder
            paths.extend(chosen[b] for b in sorted(chosen))
        return paths

    def _merged(self, snapshot: str | None, parts: list[str]) -> DataFrame:
        paths = ([snapshot] if snapshot else []) + parts
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        cols = [f.name for f in self.schema.fields]
        return self.merge(self.spark.read.schema(self.schema).parquet(*paths).select(*cols))

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch's rows; after a group's last batch, snapshot it."""
        group = batch_id // self.group_size
        cols = [f.name for f in self.schema.fields]
        df.select(*cols).write.mode("errorifexists").parquet(
            f"{self.root}/log/group={group}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")
        if (batch_id + 1) % self.group_size == 0:
            self.snapshot(group)

    def snapshot(self, group: int) -> None:
        """Write the merge of every batch of the groups up to ``group``
        (less the rows ``settle`` makes final, written first)."""
        prev, folder = self._snapshot(before=group)
        merged = self._merged(folder, self._parts(prev, upto=group))
        if self.settle is not None:
            merged = merged.persist()
            settled, merged_open = self.settle(merged)
            settled.write.mode("errorifexists").parquet(
                f"{self.root}/settled/group={group}/attempt={uuid.uuid4().hex}")
        else:
            merged_open = merged
        try:
            merged_open.write.mode("errorifexists").parquet(
                f"{self.root}/snapshot/group={group}/attempt={uuid.uuid4().hex}")
        finally:
            if self.settle is not None:
                merged.unpersist()

    def read(self) -> DataFrame:
        """The merge of every committed batch so far (less settled rows)."""
        group, folder = self._snapshot()
        return self._merged(folder, self._parts(group))

    def read_with_settled(self, settled_schema: T.StructType) -> tuple[DataFrame, DataFrame]:
        """(settled rows of the snapshots up to the newest one, open rows)."""
        group, folder = self._snapshot()
        fs, p = _fs(self.spark, f"{self.root}/settled/group=*/attempt=*/_SUCCESS")
        chosen: dict[int, str] = {}
        for status in fs.globStatus(p) or []:
            attempt = status.getPath().getParent()
            g = int(attempt.getParent().getName().split("=", 1)[1])
            folder_name = str(attempt.toString())
            if g <= group and (g not in chosen or folder_name < chosen[g]):
                chosen[g] = folder_name
        paths = [chosen[g] for g in sorted(chosen)]
        cols = [f.name for f in settled_schema.fields]
        settled = (self.spark.read.schema(settled_schema).parquet(*paths).select(*cols) if paths
                   else self.spark.createDataFrame([], settled_schema))
        return settled, self._merged(folder, self._parts(group))
