"""Lookups in stored tables by key, and one layout for two keys."""

import pytest
from pyspark.sql import functions as F

from starloom.operators import zorder
from starloom.plans import loads, searches
from starloom.plans import plays as P
from starloom.session import new_run_dir
from starloom.sources.tables import read_table


def buckets_read(found):
    """The part of the plan that tells how many buckets are read; Spark shows it
    for scans that keep the buckets apart."""
    setting = "spark.sql.sources.bucketing.autoBucketedScan.enabled"
    found.sparkSession.conf.set(setting, "false")
    try:
        return found.where("true")._jdf.queryExecution().executedPlan().toString()
    finally:
        found.sparkSession.conf.unset(setting)


def test_lookup_reads_one_bucket_and_equals_the_scan(spark, sf01):
    log = P.load_log(spark, sf01)
    for name, table in loads.LOOKUP_TABLES.items():
        stored = loads.load_lookup_table(log, name, new_run_dir(spark, "t_lookup"))
        whole = loads.keyed_table(log, name)
        assert stored.count() == whole.count() and stored.exceptAll(whole).count() == 0
        row = stored.dropna(subset=table.partition_key).first()
        key = {column: row[column] for column in table.partition_key}
        found = loads.look_up(stored, name, **key)
        assert f"SelectedBucketsCount: 1 out of {table.buckets}" in buckets_read(found)
        for column, value in key.items():
            whole = whole.where(F.col(column) == value)
        assert sorted(map(tuple, found.collect()), key=repr) == sorted(map(tuple, whole.select(*stored.columns).collect()), key=repr)
        assert spark.table(table.name).count() == stored.count()


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_one_layout_serves_both_keys(spark, request, which):
    lines = read_table(spark, request.getfixturevalue(which), "lineitem")
    target = new_run_dir(spark, "t_two_keys")
    found = {r.search_key: r for r in searches.search_two_keys(lines, target).collect()}
    stored = spark.read.parquet(f"{target}/lineitem")
    assert stored.columns == lines.columns and stored.exceptAll(lines).count() == 0 == lines.exceptAll(stored).count()
    month = F.date_format("l_shipdate", "yyyy-MM")
    for key, value in (("l_shipdate", month), ("l_partkey", F.col("l_partkey").cast("string"))):
        counts = lines.where(F.col(key).isNotNull()).groupBy(value.alias("v")).count()
        top = counts.orderBy(F.desc("count"), F.col("v") if key == "l_shipdate" else F.col("v").cast("long")).first()
        assert (found[key].search_value, found[key].matching_rows) == (top.v, top["count"])
        assert top["count"] <= found[key].rows_read <= lines.count() / 3


def test_curve_alternates_between_the_keys(spark):
    numbers = spark.createDataFrame([(a, b) for a in range(8) for b in range(8)], "a int, b int")
    for r in numbers.select("a", "b", zorder.curve_place([F.col("a"), F.col("b")]).alias("place")).collect():
        assert r.place == int("".join(x + y for x, y in zip(f"{r.a:03b}", f"{r.b:03b}")), 2)
    bounds = [3, 5, 9]
    values = spark.createDataFrame([(None,), (2,), (3,), (5,), (8,), (12,)], "v int")
    assert [r[0] for r in values.select(zorder.range_number("v", bounds)).collect()] == [0, 0, 1, 2, 2, 3]


def test_two_key_search_without_rows(spark, odd):
    assert searches.search_two_keys(read_table(spark, odd, "lineitem").where("false"), new_run_dir(spark, "t_two_keys")).count() == 0
