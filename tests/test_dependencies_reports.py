"""Functional dependencies, the exact median and reports with title lines.
Hand-made rows are made up for the tests."""

import itertools
import random
import statistics

import pytest
from pyspark.sql import types as T

from starloom.operators import dependencies
from starloom.operators.clean import exact_median, impute_median
from starloom.operators.dependencies import count_values, find_dependencies
from starloom.plans import normalize
from starloom.plans import plays as P
from starloom.session import new_run_dir


def all_dependencies(rows, columns):
    """Minimal dependencies by trying every set of columns."""
    found = {}
    for size in range(len(columns) + 1):
        for own in itertools.combinations(range(len(columns)), size):
            groups = {}
            for row in set(rows):
                groups.setdefault(tuple(row[i] for i in own), []).append(row)
            for c in set(range(len(columns))) - set(own):
                if all(len({row[c] for row in g}) == 1 for g in groups.values()) and not any(set(o) < set(own) for o, d in found if d == c):
                    found[own, c] = len(groups)
    return {(frozenset(columns[i] for i in own), columns[c], n) for (own, c), n in found.items()}


def test_dependencies_equal_trying_every_set(spark):
    rng = random.Random(3)
    for size in (1, 6, 25):
        rows = [(a := rng.choice([None, 1, 2]), b := rng.randint(0, 3), None if a is None else a * 2, (a or 0) + b, 7) for _ in range(size)]
        frame = spark.createDataFrame(rows, "a int, b int, c int, d int, e int")
        assert {tuple(d) for d in find_dependencies(frame)} == all_dependencies(rows, frame.columns)


def test_counts_that_follow_are_not_made(spark, monkeypatch):
    asked = []
    monkeypatch.setattr(dependencies, "count_values", lambda rows, sets: asked.extend(sets) or count_values(rows, sets))
    # a tells the rows apart and b determines c, so no set with one of these and more columns needs counting.
    rows = [(n, n % 6, n % 6 // 2, n % 5) for n in range(30)]
    frame = spark.createDataFrame(rows, "a int, b int, c int, d int")
    assert {tuple(d) for d in find_dependencies(frame)} == all_dependencies(rows, frame.columns)
    assert sorted("".join(sorted(s)) for s in asked) == ["a", "b", "bc", "bd", "c", "cd", "d"]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_catalog_splits_along_dependencies_and_joins_back(spark, request, which):
    catalog = P.load_catalog(spark, request.getfixturevalue(which))
    report, tables = normalize.split_by_dependencies(catalog, new_run_dir(spark, "t_split"))
    assert {(frozenset(r.determinant.split(",")) - {""}, r.dependent, r.determinant_values) for r in report.collect()} \
        == all_dependencies([tuple(r) for r in catalog.collect()], catalog.columns)
    assert len(tables) > 1 and "rest" in tables  # that they join back is checked by the load itself


def test_exact_median(spark):
    rng = random.Random(2)
    for values in ([], [3.0], [1.0, 2.0], [5.0] * 9, [rng.gauss(0, 1e6) for _ in range(501)], [float(rng.randint(0, 3)) for _ in range(500)],
                   [1e300, -1e300, 0.0, 2.0], [float("inf"), 1.0, 2.0, float("-inf")], [1.0] * 50 + [9.0] * 50):
        rows = spark.createDataFrame([(v,) for v in [*values, None, float("nan")]], "v double")
        for few in (0, 10, 1000):
            assert exact_median(rows, "v", ranges=4, few=few) == (statistics.median(values) if values else None)
    filled = impute_median(spark.createDataFrame([(1,), (2,), (None,)], "v int"), "v")
    assert sorted(r.v for r in filled.collect()) == [1, 1.5, 2]
