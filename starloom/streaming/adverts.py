"""Adverts that lead to a paid upgrade, as a stream.

Adverts and upgrades of one user are matched by the time they happened,
whichever arrives first.  Spark keeps what can still match as state: one entry
per share of the users and stretch of time as long as the matching window.  So
the number of entries follows the days and not the users, a very active user is
spread over many entries, and an entry goes once no event can reach it.

Each batch appends how many adverts and conversions it adds per day.  Spark's
file sink commits a batch's rows exactly once, so the sums are right after a
restart, and they are known at once, without waiting for the window to pass.
Events later than ``lateness`` are left out; the query's progress reports their
number as ``numRowsDroppedByWatermark``.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from datetime import date, timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from starloom.plans import plays as P
from starloom.streaming.plays import DEFAULT_LATENESS, _start, distinct_events, interval_ms, read_play_stream

ADVERT_PAGE = "Roll Advert"
UPGRADE_PAGE = "Submit Upgrade"
ADDED_SCHEMA = "advert_date date, adverts bigint, converted bigint"
#: Users and times in milliseconds of adverts without an upgrade so far, and of upgrades.
STATE_SCHEMA = "waiting_users array<string>, waiting array<bigint>, upgrade_users array<string>, upgrades array<bigint>"
#: Users are dealt into this many shares; a checkpoint keeps the number that it began with.
USER_SHARES = 64
DAY_MS = 86_400_000


def _matcher(width: int):
    """The step that matches the events of one share of the users in one stretch."""

    def match(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        stored = state.get if state.exists else ([], [], [], [])
        waiting, upgrades = list(zip(*stored[:2])), set(zip(*stored[2:]))
        arrived: list[tuple[str, int]] = []
        for batch in batches:
            for user, ts, upgrade in zip(batch["userId"].tolist(), batch["ts"].tolist(), batch["upgrade"].tolist()):
                upgrades.add((user, ts)) if upgrade else arrived.append((user, ts))
        times = defaultdict(list)
        for user, ts in sorted(upgrades):
            times[user].append(ts)

        def converts(advert: tuple[str, int]) -> bool:
            user, ts = advert
            following = bisect_right(times.get(user, []), ts)
            return following < len(times.get(user, [])) and times[user][following] <= ts + width

        day = lambda event: event[1] // DAY_MS
        adverts, converted = Counter(map(day, arrived)), Counter(day(a) for a in waiting + arrived if converts(a))
        left = [a for a in waiting + arrived if not converts(a)]
        state.update(tuple([event[i] for event in events] for events in (left, upgrades) for i in (0, 1)))
        # The last upgrade that can match comes one window after the stretch.
        state.setTimeoutTimestamp(max((int(key[1]) + 2) * width, state.getCurrentWatermarkMs() + 1))
        days = sorted(adverts | converted)
        if days:
            yield pd.DataFrame({"advert_date": [date(1970, 1, 1) + timedelta(days=d) for d in days],
                                "adverts": [adverts[d] for d in days], "converted": [converted[d] for d in days]})

    return match


def start_advert_stream(spark: SparkSession, inbox: str, target: str, checkpoint: str, window: str = "24 hours",
                        lateness: str = DEFAULT_LATENESS, max_files_per_trigger: int | None = None,
                        available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Append to ``target`` what each batch of play-log files adds to the
    number of adverts and of those followed by an upgrade within ``window``."""
    width = interval_ms(window)
    log = read_play_stream(spark, inbox, max_files_per_trigger).where(F.col("page").isin(ADVERT_PAGE, UPGRADE_PAGE))
    upgrade = F.col("page") == UPGRADE_PAGE
    stretch = lambda ts: F.floor(ts / F.lit(width))
    # An upgrade can follow adverts of its own stretch and of the one before.
    stretches = F.when(upgrade, F.sequence(stretch(F.col("ts") - width), stretch(F.col("ts") - 1))) \
        .otherwise(F.array(stretch(F.col("ts"))))
    events = distinct_events(log.where(P.logged_in(log)), lateness) \
        .select(F.pmod(F.xxhash64("userId"), F.lit(USER_SHARES)).alias("share"), F.explode(stretches).alias("stretch"),
                "userId", "ts", upgrade.alias("upgrade"), "event_time")
    added = events.groupBy("share", "stretch").applyInPandasWithState(
        _matcher(width), ADDED_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
    return _start(added.writeStream.format("parquet").outputMode("append").option("path", target),
                  checkpoint, available_now, processing_time)


def read_advert_conversions(spark: SparkSession, target: str) -> DataFrame:
    """Adverts and conversions per day of the advert so far."""
    return spark.read.schema(ADDED_SCHEMA).parquet(target).groupBy("advert_date") \
        .agg(F.sum("adverts").alias("adverts"), F.sum("converted").alias("converted"))
