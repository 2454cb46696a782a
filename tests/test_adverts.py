"""Adverts and the upgrades that follow them, fed in any order."""

import datetime
import random
import uuid
from collections import Counter

from starloom.session import new_run_dir
from starloom.sources.tables import PLAY_LOG_SCHEMA
from starloom.streaming import adverts as A

START = 1_709_251_200_000  # 2024-03-01 00:00:00 UTC
HOUR = 3_600_000


def _event(user, ts, page, item=0):
    return (None, "Logged In", "N", "F", item, "L", None, "free", "Town", "PUT", page, float(START), 1, None, 200, ts, "agent",
            user, datetime.date(2024, 3, 1))


def _stream(spark, deliveries):
    root = new_run_dir(spark, "adverts_test")
    for rows in deliveries:
        spark.createDataFrame(rows, PLAY_LOG_SCHEMA).coalesce(1).write.parquet(f"{root}/inbox/{uuid.uuid4().hex}")
        A.start_advert_stream(spark, f"{root}/inbox/*", f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return {str(r.advert_date): (r.adverts, r.converted) for r in A.read_advert_conversions(spark, f"{root}/out").collect()}


def test_bounds_repeats_and_early_upgrades(spark):
    # Made-up events.  User 1's upgrade arrives before its adverts.
    first = [_event("1", START + 24 * HOUR, A.UPGRADE_PAGE), _event("2", START, A.ADVERT_PAGE), _event("", START, A.ADVERT_PAGE),
             _event(None, START, A.ADVERT_PAGE)]
    second = [_event("1", START, A.ADVERT_PAGE), _event("1", START - 1, A.ADVERT_PAGE), _event("1", START + 24 * HOUR, A.ADVERT_PAGE),
              _event("2", START, A.ADVERT_PAGE), _event("2", START, A.ADVERT_PAGE, item=1), _event("2", START + 1, A.UPGRADE_PAGE),
              _event("2", START + 2, A.UPGRADE_PAGE)]
    assert _stream(spark, [first, second]) == {"2024-02-29": (1, 0), "2024-03-01": (3, 3), "2024-03-02": (1, 0)}


def test_equals_comparing_all_events(spark):
    rng = random.Random(8)
    rows = list({_event(str(rng.randrange(4)), START + rng.randrange(120) * HOUR, rng.choice([A.ADVERT_PAGE] * 4 + [A.UPGRADE_PAGE]))
                 for _ in range(150)})
    upgrades = [(r[17], r[15]) for r in rows if r[10] == A.UPGRADE_PAGE]
    adverts, converted = Counter(), Counter()
    for r in rows:
        if r[10] == A.ADVERT_PAGE:
            day = str(datetime.date(2024, 3, 1) + datetime.timedelta(milliseconds=r[15] - START))
            adverts[day] += 1
            converted[day] += any(u == r[17] and 0 < ts - r[15] <= 24 * HOUR for u, ts in upgrades)
    assert _stream(spark, [rows[:50], rows[40:100], rows[100:]]) == {d: (n, converted[d]) for d, n in adverts.items()}


def test_stored_entries_follow_the_days_and_not_the_users(spark):
    # Made-up events of 1,000 users on one day; every second one upgrades an hour later.
    rows = [_event(str(u), START + HOUR, A.ADVERT_PAGE) for u in range(1000)]
    rows += [_event(str(u), START + 2 * HOUR, A.UPGRADE_PAGE) for u in range(0, 1000, 2)]
    root = new_run_dir(spark, "adverts_test")
    spark.createDataFrame(rows, PLAY_LOG_SCHEMA).write.parquet(f"{root}/inbox/{uuid.uuid4().hex}")
    query = A.start_advert_stream(spark, f"{root}/inbox/*", f"{root}/out", f"{root}/checkpoint")
    query.awaitTermination()
    entries = [o["numRowsTotal"] for p in query.recentProgress for o in p["stateOperators"] if "PandasWithState" in o["operatorName"]]
    # Upgrades are also kept for adverts of the day before.
    assert 0 < max(entries) <= 2 * A.USER_SHARES
    assert [tuple(r)[1:] for r in A.read_advert_conversions(spark, f"{root}/out").collect()] == [(1000, 500)]
