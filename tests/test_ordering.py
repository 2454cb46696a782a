"""Top-k reports: ties broken by key with NULL keys last, ranks 1..k."""

from pyspark.sql import functions as F

from starloom.operators import ordering


def test_top_k_puts_null_keys_last_among_ties(spark):
    # made-up counts: a NULL key ties with "b" for the top count
    df = spark.createDataFrame([(None, 5), ("b", 5), ("a", 3), ("c", 1)], "key string, n int")
    top = ordering.top_k(df, [F.col("n").desc(), F.col("key").asc_nulls_last()], 2)
    assert [(r.rank, r.key, r.n) for r in top.orderBy("rank").collect()] == [(1, "b", 5), (2, None, 5)]


def test_top_with_ties_keeps_every_maximum(spark):
    df = spark.createDataFrame([("x", 4), ("y", 4), ("z", 2), (None, 4)], "key string, n int")
    got = sorted((r.key or "", r.n) for r in ordering.top_with_ties(df, "n").collect())
    assert got == [("", 4), ("x", 4), ("y", 4)]
