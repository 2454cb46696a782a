"""Active listeners, retention, song feedback and the as-of join.
Hand-made rows are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from starloom.operators.joins import as_of_join
from starloom.plans import listeners, songs
from starloom.plans import plays as P
from starloom.session import new_run_dir
from tests.oracle import assert_same

CASES = [(listeners.run_active_listeners, listeners.ACTIVE_LISTENERS_SQL), (listeners.run_listener_retention, listeners.LISTENER_RETENTION_SQL),
         (songs.run_song_feedback, songs.SONG_FEEDBACK_SQL)]


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=["active", "retention", "feedback"])
def test_matches_sql(spark, request, which, run, sql):
    source = request.getfixturevalue(which)
    assert_same(run(spark, source), sql, source)


def test_files_in_any_order_and_twice_give_the_same_listeners(spark, odd):
    log = P.load_log(spark, odd)
    parts = [log.where(F.dayofmonth("file_date") % 3 == i) for i in range(3)]
    target = new_run_dir(spark, "t_active")
    for part in (parts[2], parts[0], parts[2], parts[1]):
        listeners.add_listeners(part, target)
    assert_same(listeners.active_listeners(spark, target), listeners.ACTIVE_LISTENERS_SQL, odd)
    stored = spark.read.parquet(f"{target}/listeners")
    assert stored.select("number").distinct().count() == stored.select("user_id").distinct().count() == stored.count()


@pytest.mark.parametrize("same_time", [True, False])
def test_as_of_join_equals_looking_back(spark, same_time):
    rng = random.Random(5)
    right = [(rng.choice("ab"), rng.randint(0, 60), rng.randint(0, 2), rng.choice(["free", "paid", None])) for _ in range(60)]
    right += [(None, 1, 0, "lost"), ("a", None, 0, "lost")]
    left = [(n, rng.choice(["a", "b", "c", None]), rng.choice([None, *range(70)]), rng.randint(0, 2)) for n in range(200)]
    found = as_of_join(spark.createDataFrame(left, "row int, key string, at long, nth int"),
                       spark.createDataFrame(right, "key string, at long, nth int, level string"), ["key"], ["at", "nth"], ["level"], same_time, width=10)
    assert found.columns == ["row", "key", "at", "nth", "level"]
    levels = {r.row: r.level for r in found.collect()}
    assert len(levels) == len(left)
    for n, key, at, nth in left:
        earlier = [(t, i, level is not None, level or "") for k, t, i, level in right if key is not None and at is not None and k == key
                   and t is not None and ((t, i) < (at, nth) or same_time and (t, i) == (at, nth))]
        assert levels[n] == (max(earlier)[3] or None if earlier else None)
