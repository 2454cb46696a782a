"""Erasing cancelled users from stored tables, and song recommendations."""

import datetime
import random

import pytest
from pyspark.sql import functions as F
from starloom.plans import plays as P
from starloom.plans import recommendations as R
from starloom.sources.tables import PLAY_LOG_SCHEMA

START = 1_709_251_200_000  # 2024-03-01 00:00:00 UTC
DAY = 86_400_000


def _event(user, ts, page, session, song=None, day=0):
    return (song and "A", "Logged In", "N", "F", 0, "L", song and 180.0, "free", "Town", "PUT", page, float(START), session,
            song, 200, ts, "agent", user, datetime.date(2024, 3, 1 + day))


def test_recommendations_follow_taste(spark):
    # Made-up listeners of two kinds, each playing part of the songs of their kind.
    rng, rows = random.Random(4), []
    for user in range(60):
        for i, song in enumerate(rng.sample(range(30), 14)):
            rows.append(_event(str(user), START + user * DAY // 60 + i, "NextSong", user, f"{'ab'[user % 2]}{song}"))
    rows += [_event("", START, "NextSong", 99, "a1"), _event("60", START, "Home", 98)]
    log = spark.createDataFrame(rows, PLAY_LOG_SCHEMA)
    found = R.recommend_songs(log, k=5, rank=4).collect()
    heard = {(r[17], r[13]) for r in rows}
    assert len(found) == 300 and not {(r.user_id, r.song) for r in found} & heard
    assert sum(r.song[0] == "ab"[int(r.user_id) % 2] for r in found) >= 285
    assert R.recommend_songs(log.limit(0)).isEmpty()


def test_plays_count_each_event_once(spark):
    # Made-up plays: a file delivered twice, and two events whose names differ only in which one is missing.
    first, last = list(_event("1", START, "NextSong", 1, "S")), list(_event("1", START, "NextSong", 1, "S"))
    first[2], first[5], last[2], last[5] = "N", None, None, "N"
    rows = [tuple(first), tuple(last), _event("1", START, "NextSong", 1, "S"), _event("1", START, "NextSong", 1, "S", day=1),
            _event(None, START, "NextSong", 1, "S"), _event("1", START, "Home", 1), _event("1", START + 1, "NextSong", 2, "S")]
    log = spark.createDataFrame(rows, PLAY_LOG_SCHEMA)
    found = {(r.userId, r.sessionId): r.plays for r in R.session_plays(log).collect()}
    assert found == {("1", 1): 3, (None, 1): 1, ("1", 2): 1}
    assert sum(found.values()) == P.plays(log).count()


def test_songs_to_choose_from_travel_as_numbers(spark):
    # Names of any length must not follow every pair of a listener and a song.
    heard = spark.createDataFrame([(1, 1, 5), (1, 2, 1), (2, 3, 1)], "user int, item int, plays long")
    together = spark.createDataFrame([(1, 2), (1, 4), (3, 4)], "a int, b int")
    found = R.songs_to_choose_from(heard, together, popular=1)
    assert found.dtypes == [("user", "int"), ("item", "int")]
    assert sorted(map(tuple, found.collect())) == [(1, 4), (2, 1), (2, 4)]
