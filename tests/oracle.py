"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

import datetime
import decimal
import math
import os

import duckdb


def duck(sql: str, source: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(source):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(source, f)}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, [tuple(r) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0)
                 for v in row)


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same(spark_df, sql: str, source: str, rel: float = 1e-9, ordered: bool = False):
    names, expected = duck(sql, source)
    assert spark_df.columns == names, (spark_df.columns, names)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(expected), (len(got), len(expected))
    if not ordered:
        got = sorted(got, key=_key)
        expected = sorted(expected, key=_key)
    for g, e in zip(got, expected):
        assert all(_close(a, b, rel) for a, b in zip(g, e)), (g, e)
