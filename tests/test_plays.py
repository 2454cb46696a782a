"""Clickstream reports against independent SQL over the same tables."""

import pytest

from starloom.plans import plays as P
from tests.oracle import assert_same

CASES = [
    (P.run_plays_per_day, P.PLAYS_PER_DAY_SQL),
    (P.run_level_share, P.LEVEL_SHARE_SQL),
    (P.run_page_share, P.PAGE_SHARE_SQL),
    (P.run_plays_by_weekday, P.PLAYS_BY_WEEKDAY_SQL),
    (P.run_plays_by_hour, P.PLAYS_BY_HOUR_SQL),
    (P.run_pages_not_visited, P.PAGES_NOT_VISITED_SQL),
    (P.run_pages_only_anonymous, P.PAGES_ONLY_ANONYMOUS_SQL),
    (P.run_users_by_gender, P.USERS_BY_GENDER_SQL),
    (P.run_top_artists, P.TOP_ARTISTS_SQL),
    (P.run_top_artists_with_ties, P.TOP_ARTISTS_WITH_TIES_SQL),
    (P.run_avg_group_size, P.AVG_GROUP_SIZE_SQL),
    (P.run_songs_per_session, P.SONGS_PER_SESSION_SQL),
    (P.run_songs_between_home, P.SONGS_BETWEEN_HOME_SQL),
    (P.run_downgrade_timeline, P.DOWNGRADE_TIMELINE_SQL),
    (P.run_downgrade_phase_rows, P.DOWNGRADE_PHASE_ROWS_SQL),
    (P.run_latest_level_per_user, P.LATEST_LEVEL_PER_USER_SQL),
    (P.run_play_id_hash, P.PLAY_ID_HASH_SQL),
    (P.run_title_search_ci, P.TITLE_SEARCH_CI_SQL),
    (P.run_user_insert_ignore, P.USER_INSERT_IGNORE_SQL),
    (P.run_user_delta_insert, P.USER_DELTA_INSERT_SQL),
    (P.run_dim_songs, P.DIM_SONGS_SQL),
    (P.run_dim_artists, P.DIM_ARTISTS_SQL),
    (P.run_dim_time, P.DIM_TIME_SQL),
    (P.run_dim_users, P.DIM_USERS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, run, sql):
    if which == "odd" and run is P.run_dim_users:
        pytest.skip("the odd tables hold plays tied on (ts, itemInSession) with different names; any may win")
    source = request.getfixturevalue(which)
    assert_same(run(spark, source), sql, source)


def test_pages_are_reduced_before_they_are_compared(spark, sf001):
    plan = P.run_pages_only_anonymous(spark, sf001)._jdf.queryExecution().optimizedPlan()
    joins = [line for line in plan.toString().split("\n") if "Join" in line or "Aggregate" in line]
    # The visited pages lie below the join, one row each.
    assert "Join" in " ".join(joins[:-1]) and "Aggregate" in joins[-1]


def test_catalog_normalize_round_trip(spark, sf01):
    from starloom.plans.normalize import ARTIST_COLUMNS, normalize_catalog
    from starloom.session import new_run_dir
    catalog = P.load_catalog(spark, sf01)
    out = normalize_catalog(catalog, new_run_dir(spark, "t_norm"))
    artists = out["artists"]
    assert artists.select("artist_key").distinct().count() == artists.count() == \
        catalog.select(*ARTIST_COLUMNS).distinct().count()
    cond = out["songs"].artist_key == artists.artist_key
    back = out["songs"].join(artists, cond).select("song_id", "title", "year", "duration", *ARTIST_COLUMNS)
    expected = catalog.select("song_id", "title", "year", "duration", *ARTIST_COLUMNS).distinct()
    assert back.count() == expected.count()
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_approximate_reports_within_bounds(spark, sf01):
    import duckdb
    approx = {r.play_date: r.listeners for r in P.run_distinct_listeners_approx(spark, sf01).collect()}
    exact = dict(duckdb.sql(
        f"""SELECT CAST(epoch_ms(ts) AS DATE), count(DISTINCT userId) FROM (SELECT DISTINCT * EXCLUDE (file_date)
            FROM '{sf01}/play_log.parquet') WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> '' GROUP BY 1"""
    ).fetchall())
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    lengths = sorted(r[0] for r in duckdb.sql(
        f"""SELECT length FROM (SELECT DISTINCT * EXCLUDE (file_date) FROM '{sf01}/play_log.parquet')
            WHERE page = 'NextSong' AND length IS NOT NULL""").fetchall())
    n = len(lengths)
    import math
    for r in P.run_play_length_quantiles(spark, sf01).collect():
        target = math.ceil(r.p * n)
        ranks = [i + 1 for i, v in enumerate(lengths) if v == r.value]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
