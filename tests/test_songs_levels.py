"""Song matching, songs played together, level periods, session keys, checks by
query and visitors per night.  Hand-made rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from starloom.operators.quality import DataQualityError
from starloom.plans import arrivals, levels, loads, normalize, songs
from starloom.plans import plays as P
from starloom.session import new_run_dir
from tests.oracle import assert_same

CASES = [(songs.run_catalog_match_repair, songs.REPAIR_CATALOG_MATCH_SQL),
         (songs.run_songs_played_together, songs.SONGS_PLAYED_TOGETHER_SQL),
         (levels.run_user_level_history, levels.USER_LEVEL_HISTORY_SQL),
         (loads.run_star_expected_checks, loads.STAR_EXPECTED_CHECKS_SQL),
         (arrivals.run_visitors_per_night, arrivals.VISITORS_PER_NIGHT_SQL),
         (arrivals.run_arrivals_origin_demographics, arrivals.ARRIVALS_ORIGIN_DEMOGRAPHICS_SQL),
         (lambda spark, source: songs.run_play_fact_single_match(spark, source).drop("songplay_id"), songs.SINGLE_MATCH_SQL)]


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=["repair", "together", "levels", "checks", "nights", "origins", "single_match"])
def test_matches_sql(spark, request, which, run, sql):
    source = request.getfixturevalue(which)
    assert_same(run(spark, source), sql, source)


def test_session_table_restores_events(spark, odd):
    log = P.load_log(spark, odd)
    out = normalize.normalize_events(log, new_run_dir(spark, "t_sessions"))
    assert out["sessions"].select("session_key").distinct().count() == out["sessions"].count() \
        == log.select(*normalize.SESSION_COLUMNS).distinct().count()
    back = out["events"].join(out["sessions"], "session_key").withColumnRenamed("item_in_session", "itemInSession")
    columns = [c for c in P.EVENT_COLUMNS if c in back.columns]
    assert set(P.EVENT_COLUMNS) == set(columns)
    events = P.events(log).select(*columns)
    assert back.count() == events.count() and back.select(*columns).exceptAll(events).count() == 0


def test_late_and_repeated_files_correct_the_history(spark, odd):
    log = P.load_log(spark, odd)
    days = [r[0] for r in log.select("file_date").distinct().orderBy("file_date").collect()]
    late, early = (log.where(F.col("file_date").isin(part)) for part in (days[::2], days[1::2]))
    target = new_run_dir(spark, "t_levels")
    for part in (late, early, late):
        history = levels.load_level_history(spark, part, target, files_per_step=100)
    once = levels.level_periods(levels.short_plays(log))
    assert history.count() == once.count() and history.exceptAll(once).count() == 0


def test_checks_compare_by_kind_and_report_before_failing(spark):
    rows = spark.createDataFrame([("S1",)], "song_id string")
    queries = ["SELECT 1.0", "SELECT '1'", "SELECT CAST(NULL AS INT)", "SELECT song_id FROM songs WHERE false", "SELECT song_id FROM songs"]
    target = new_run_dir(spark, "t_checks")
    with pytest.raises(DataQualityError):
        loads.check_songs(rows, target, queries, [1, 1, None, None, "S1"])
    assert {r.check: r.passed for r in spark.read.parquet(target).collect()} == \
        {"1": True, "2": False, "3": True, "4": False, "5": True}
    with pytest.raises(ValueError):
        loads.check_songs(rows, target, queries, [1])
