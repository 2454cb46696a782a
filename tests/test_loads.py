"""Loads of the play star: lake, warehouse, incremental, backfill, keyed tables."""

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from starloom.plans import loads as L
from starloom.plans import plays as P
from starloom.session import new_run_dir
from tests.oracle import assert_same

CASES = [
    (L.run_play_warehouse_load, L.WAREHOUSE_FACT_SQL),
    (L.run_monthly_backfill, L.MONTHLY_BACKFILL_SQL),
    (L.run_event_csv_consolidate, L.EVENT_CSV_CONSOLIDATE_SQL),
    (L.run_layout_rewrite, L.LAYOUT_REWRITE_SQL),
    (L.run_star_quality_gate, L.STAR_QUALITY_GATE_SQL),
    (L.run_session_lookup_tables, L.SESSION_TABLE_SQL),
    (L.run_session_item, L.SESSION_ITEM_SQL),
    (L.run_song_listeners, L.SONG_LISTENERS_SQL),
    (L.run_session_playlist, L.SESSION_PLAYLIST_SQL),
    (L.run_play_star_incremental_load, L.INCREMENTAL_USERS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, run, sql):
    assert_same(run(spark, sf01), sql, sf01)


def test_lake_build(spark, sf01):
    out = L.run_play_lake_build(spark, sf01)
    assert out.select("songplay_id").distinct().count() == out.count()
    assert_same(out.drop("songplay_id"), L.LAKE_SONGPLAYS_SQL, sf01)


def test_lake_build_opens_only_the_table_it_returns(spark, sf001, monkeypatch):
    opened, parquet = [], DataFrameReader.parquet
    monkeypatch.setattr(DataFrameReader, "parquet", lambda self, *paths, **options: opened.extend(paths) or parquet(self, *paths, **options))
    L.run_play_lake_build(spark, sf001)
    # songs has a folder per artist and year, which opening it would list.
    assert [path.rsplit("/", 1)[1] for path in opened if "/play_lake/" in path] == ["songplays"]


def test_warehouse_rerun_adds_nothing(spark, sf001):
    target = new_run_dir(spark, "test_warehouse")
    log, catalog = P.load_log(spark, sf001), P.load_catalog(spark, sf001)
    first = L.load_play_warehouse(spark, log, catalog, target)["songplays"].count()
    second = L.load_play_warehouse(spark, log, catalog, target)["songplays"].count()
    assert first == second > 0


def test_incremental_resume_gives_same_users(spark, sf001):
    log, catalog = P.load_log(spark, sf001), P.load_catalog(spark, sf001)
    whole = L.load_star_incrementally(spark, log, catalog, new_run_dir(spark, "t_inc_a"), files_per_step=40)
    target = new_run_dir(spark, "t_inc_b")
    L.load_star_incrementally(spark, log, catalog, target, files_per_step=20, max_steps=2)
    resumed = L.load_star_incrementally(spark, log, catalog, target, files_per_step=20)
    assert sorted(whole["users"].collect()) == sorted(resumed["users"].collect())
    assert whole["songplays"].count() == resumed["songplays"].count()
    ids = resumed["songplays"].select("songplay_id")
    assert ids.distinct().count() == ids.count()


def test_backfill_replaces_only_its_months(spark, sf001):
    log, catalog = P.load_log(spark, sf001), P.load_catalog(spark, sf001)
    target = new_run_dir(spark, "t_backfill")
    full = L.backfill_months(log, catalog, target).count()
    again = L.backfill_months(log, catalog, target, "2024-04", "2024-04").count()
    assert full == again
    may = L.backfill_months(log.where("1 = 0"), catalog, target, "2024-05", "2024-05")
    assert may.where("month = 5").count() == 0 and may.where("month = 3").count() > 0
