"""Nested-value operators, the Python-function helpers and catalog loads,
each checked against a brute-force computation or an exact count."""

import datetime
import uuid

import pytest
from pyspark.sql import functions as F

from starloom.functions import udfs
from starloom.functions.time import from_epoch_ms
from starloom.operators.clean import stamp_load_dates
from starloom.operators.nested import explode_array, map_to_columns, select_nested
from starloom.sources.catalog import load_dimension, load_fact, reset_tables
from starloom.sources.tables import read_table


def test_explode_array_positions_and_empty_rows(spark):
    df = spark.createDataFrame([(1, ["a", "b"]), (2, []), (3, None), (4, ["c", None])], "id int, xs array<string>")
    got = sorted(explode_array(df, "xs", "x", position="i").collect())
    assert got == [(1, 0, "a"), (1, 1, "b"), (4, 0, "c"), (4, 1, None)]
    kept = explode_array(df, "xs", keep_empty=True)
    assert sorted(r.id for r in kept.collect()) == [1, 1, 2, 3, 4, 4]


def test_select_nested_posts(spark, sf001):
    posts = read_table(spark, sf001, "posts")
    got = select_nested(posts, {"title": "data.title", "score": "data.score"}).collect()
    want = posts.select("data.title", "data.score").collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in want]
    assert select_nested(posts, ["data.author"]).columns == ["author"]


def test_map_to_columns_missing_keys_and_types(spark):
    df = spark.createDataFrame([(1, {"k": "5", "v": "x"}), (2, {"k": "not a number"}), (3, None)],
                               "id int, m map<string,string>")
    got = sorted(map_to_columns(df, "m", ["k", "v"], types={"k": "int"}).collect())
    assert got == [(1, 5, "x"), (2, None, None), (3, None, None)]


def test_stamp_load_dates(spark):
    df = spark.createDataFrame([(1,), (2,)], "id int")
    rows = stamp_load_dates(df, "2024-05-01").collect()
    assert {(r.start_date, r.end_date) for r in rows} == {(datetime.date(2024, 5, 1),) * 2}


def test_python_hour_matches_builtin(spark, sf001):
    log = read_table(spark, sf001, "play_log", declared=True).select("ts")

    def hour(ts):  # the row-wise form a built-in should replace
        return None if ts is None else (
            datetime.datetime(1970, 1, 1) + datetime.timedelta(milliseconds=ts)).hour

    with_udf = udfs.apply_udf(log, hour, "ts", "h", "int").withColumn("b", udfs.hour_of_day("ts"))
    assert with_udf.where(~F.col("h").eqNullSafe(F.col("b"))).count() == 0
    assert with_udf.where(F.col("b") != F.hour(from_epoch_ms("ts"))).count() == 0


def test_registered_function_in_sql(spark):
    udfs.register_udf(spark, "double_it", lambda x: None if x is None else 2 * x, "int")
    spark.createDataFrame([(1,), (None,), (4,)], "x int").createOrReplaceTempView("nums")
    got = sorted(spark.sql("SELECT double_it(x) AS y FROM nums").collect(), key=lambda r: (r.y is None, r.y))
    assert [r.y for r in got] == [2, 8, None]


def test_map_udf_and_vectorised_map(spark, sf001):
    lines = spark.createDataFrame([("a=1;b=2",), ("bad",), (None,)], "s string")

    def parse(s):
        if s is None or "=" not in s:
            return None
        return dict(part.split("=", 1) for part in s.split(";"))

    got = udfs.apply_map_udf(lines, parse, "s", "m").select(F.col("m")["b"].alias("b")).collect()
    assert sorted(r.b for r in got if r.b) == ["2"] and len(got) == 3
    part = read_table(spark, sf001, "part").select("p_name")
    lowered = udfs.map_elements(part, lambda s: s.str.lower(), "p_name", "low")
    assert lowered.where(~F.col("low").eqNullSafe(F.lower("p_name"))).count() == 0


@pytest.fixture()
def database():
    return f"load_{uuid.uuid4().hex[:12]}"


def test_reset_and_load_tables(spark, sf001, database):
    orders = read_table(spark, sf001, "orders")
    customer = read_table(spark, sf001, "customer")
    names = reset_tables(spark, database, {"orders": orders.schema, "customer": customer.schema})
    assert names == [f"{database}.orders", f"{database}.customer"]
    first, second = orders.where("o_orderkey % 2 = 0"), orders.where("o_orderkey % 2 = 1")
    load_fact(first, f"{database}.orders")
    both = load_fact(second, f"{database}.orders")
    assert both.count() == orders.count()
    assert load_fact(second, f"{database}.orders").count() == orders.count() + second.count()
    assert load_dimension(customer, f"{database}.customer").count() == customer.count()
    assert load_dimension(customer, f"{database}.customer").count() == customer.count()
    assert load_dimension(customer, f"{database}.customer", truncate=False).count() == 2 * customer.count()
    reset_tables(spark, database, {"orders": orders.schema})
    assert spark.table(f"{database}.orders").count() == 0
