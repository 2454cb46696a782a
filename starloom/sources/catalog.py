"""Tables in the session catalog: create afresh, append facts, load dimensions.

These are the warehouse-style loads on Spark's own catalog: a database is a
catalog namespace, tables are Parquet tables under the warehouse folder (or
an explicit location), and a load is a DataFrame write.  Appends and
overwrites are file commits, so a failed task is retried without leaving
partial rows behind.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _ddl(schema: T.StructType | str) -> str:
    if isinstance(schema, str):
        return schema
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def reset_tables(spark: SparkSession, database: str, schemas: Mapping[str, T.StructType | str],
                 partitioned_by: Mapping[str, list[str]] | None = None) -> list[str]:
    """Create ``database`` if missing, then drop and recreate each table of
    ``schemas`` (name -> schema or DDL column list) as an empty Parquet
    table.  Returns the qualified table names."""
    partitioned_by = partitioned_by or {}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = []
    for name, schema in schemas.items():
        qualified = f"`{database}`.`{name}`"
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        parts = partitioned_by.get(name)
        clause = f" PARTITIONED BY ({', '.join(parts)})" if parts else ""
        spark.sql(f"CREATE TABLE {qualified} ({_ddl(schema)}) USING parquet{clause}")
        names.append(f"{database}.{name}")
    return names


def load_fact(df: DataFrame, table: str) -> DataFrame:
    """Append ``df`` to the fact table ``table``; duplicates are kept, so
    loading the same rows twice stores them twice.  Columns are matched by
    name."""
    spark = df.sparkSession
    target = spark.table(table)
    df.select(*target.columns).write.mode("append").insertInto(table)
    return spark.table(table)


def load_dimension(df: DataFrame, table: str, truncate: bool = True) -> DataFrame:
    """Replace the rows of dimension table ``table`` with ``df`` (or append
    them when ``truncate`` is false).  Columns are matched by name."""
    spark = df.sparkSession
    target = spark.table(table)
    df.select(*target.columns).write.insertInto(table, overwrite=truncate)
    return spark.table(table)
