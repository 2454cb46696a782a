"""The play-log streams: late rows, repeated deliveries and restarts.

The events below are made up for the test.  They are written as daily files
in two deliveries; the stream is stopped after the first and restarted from
its checkpoint for the second.  Results are compared with the batch jobs
over the same rows and with a plain-Python sessionizer.
"""

import datetime
import os

from pyspark.sql import functions as F

from starloom.plans import plays as P
from starloom.session import new_run_dir
from starloom.sources.tables import PLAY_LOG_SCHEMA
from starloom.streaming import plays as S

MIN = 60_000
DAY0 = 1_717_200_000_000  # 2024-06-01 00:00:00 UTC


def _row(user, ts, page="NextSong", song="Song A", artist="Artist A", length=200.0, day=None, session=1):
    file_date = day or datetime.date(2024, 6, 1) + datetime.timedelta(days=(ts - DAY0) // 86_400_000)
    return (artist if page == "NextSong" else None, "Logged In" if user else "Logged Out", "Ann", "F", 0, "Lee",
            length if page == "NextSong" else None, "free", "Town, ST", "PUT", page, None, session,
            song if page == "NextSong" else None, 200, ts, "agent", user, file_date)


def _rows():
    d1, d2, d3 = datetime.date(2024, 6, 1), datetime.date(2024, 6, 2), datetime.date(2024, 6, 3)
    rows = [
        _row("7", DAY0 + 10 * MIN),
        _row("7", DAY0 + 40 * MIN),                   # exactly the gap later: same session
        _row("7", DAY0 + 70 * MIN + 1, page="Home"),  # one ms more than the gap: new session
        _row("7", DAY0 + 70 * MIN + 1, page="Home", day=d2),  # the same event delivered again
        _row("8", DAY0 + 5 * MIN, song="No Match", day=d1),
        _row("", DAY0 + 6 * MIN, page="Home"),        # logged out: not in sessions
        _row(None, DAY0 + 7 * MIN, page="Home"),
        _row("8", DAY0 + 23 * 60 * MIN, day=d3),      # two days late
        _row("x9", DAY0 + 30 * 60 * MIN, session=2),  # non-numeric user id
        _row("7", DAY0 + 49 * 60 * MIN),
    ]
    return rows


def _deliver(spark, rows, root):
    df = spark.createDataFrame(rows, PLAY_LOG_SCHEMA)
    days = sorted({r[-1] for r in rows})
    inbox = f"{root}/inbox"
    for group in (days[:2], days[2:]):
        df.where(F.col("file_date").isin(group)).write.mode("append").partitionBy("file_date").parquet(inbox)
        yield inbox


def _run(spark, rows, start):
    root = new_run_dir(spark, "stream_test")
    for inbox in _deliver(spark, rows, root):
        start(inbox, f"{root}/checkpoint", root).awaitTermination()
    return root


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def _catalog(spark):
    from starloom.sources.tables import SONG_CATALOG_SCHEMA
    return spark.createDataFrame(
        [(1, "AR1", None, None, "", "Artist A", "SO1", "Song A", 200.0, 2001),
         (1, "AR1", None, None, "", "Artist A", "SO2", "Song A", 200.0, 2001)],  # two songs share the match
        SONG_CATALOG_SCHEMA)


def test_daily_plays_stream_matches_batch(spark):
    rows = _rows()
    root = _run(spark, rows, lambda inbox, ck, r: S.start_daily_plays_stream(spark, inbox, f"{r}/daily", ck))
    batch = P.plays_per_day(P.plays(spark.createDataFrame(rows, PLAY_LOG_SCHEMA)))
    assert _sorted(S.read_daily_plays(spark, f"{root}/daily")) == _sorted(batch)


def test_play_fact_stream_matches_batch(spark):
    rows = _rows()
    catalog = _catalog(spark)
    root = _run(spark, rows,
                lambda inbox, ck, r: S.start_play_fact_stream(spark, inbox, catalog, f"{r}/lake", ck))
    lake = S.read_play_fact(spark, f"{root}/lake")
    batch = P.songplays(P.plays(spark.createDataFrame(rows, PLAY_LOG_SCHEMA)), catalog)
    assert _sorted(lake) == _sorted(batch.select(*P.FACT_COLUMNS))
    assert os.path.isdir(f"{root}/lake/year=2024/month=6")


def _brute_sessions(rows, gap_ms):
    events = sorted({r[:-1] for r in rows if r[17]}, key=lambda r: (r[17], r[15]))
    out, current = [], None
    for r in events:
        user, ts, play = r[17], r[15], r[10] == "NextSong"
        if current and current[0] == user and ts - current[2] <= gap_ms:
            current = [user, current[1], ts, current[3] + 1, current[4] + play]
        else:
            if current:
                out.append(current)
            current = [user, ts, ts, 1, int(play)]
    out.append(current)
    epoch = datetime.datetime(1970, 1, 1)
    return sorted((u, epoch + datetime.timedelta(milliseconds=s), epoch + datetime.timedelta(milliseconds=e + gap_ms),
                   n, p) for u, s, e, n, p in out)


def test_activity_sessions_match_brute_force(spark):
    rows = _rows()
    root = _run(spark, rows, lambda inbox, ck, r: S.start_activity_stream(spark, inbox, f"{r}/activity", ck))
    got = _sorted(S.read_activity_sessions(spark, f"{root}/activity"))
    assert got == _brute_sessions(rows, 30 * MIN)
    assert [g[3] for g in got if g[0] == "7"] == [2, 1, 1]


def test_restart_without_new_files_changes_nothing(spark):
    rows = _rows()
    root = _run(spark, rows, lambda inbox, ck, r: S.start_daily_plays_stream(spark, inbox, f"{r}/daily", ck))
    before = _sorted(S.read_daily_plays(spark, f"{root}/daily"))
    S.start_daily_plays_stream(spark, f"{root}/inbox", f"{root}/daily", f"{root}/checkpoint").awaitTermination()
    assert _sorted(S.read_daily_plays(spark, f"{root}/daily")) == before


def test_snapshots_give_the_same_answer(spark):
    rows = _rows()
    every = _run(spark, rows, lambda inbox, ck, r: S.start_activity_stream(
        spark, inbox, f"{r}/activity", ck, group_size=1))
    assert os.path.isdir(f"{every}/activity/snapshot/group=0")
    got = _sorted(S.read_activity_sessions(spark, f"{every}/activity"))
    assert got == _brute_sessions(rows, 30 * MIN)
    daily = _run(spark, rows, lambda inbox, ck, r: S.start_daily_plays_stream(
        spark, inbox, f"{r}/daily", ck, group_size=1))
    batch = P.plays_per_day(P.plays(spark.createDataFrame(rows, PLAY_LOG_SCHEMA)))
    assert _sorted(S.read_daily_plays(spark, f"{daily}/daily")) == _sorted(batch)


def test_partial_log_skips_uncommitted_attempts(spark):
    from starloom.streaming.partials import PartialLog
    root = new_run_dir(spark, "partial_log_test")
    log = PartialLog(spark, root, S.DAILY_PARTIAL_SCHEMA, S._merge_daily, group_size=2)
    day = datetime.date(2024, 6, 1)
    for batch_id in range(5):
        log.write(spark.createDataFrame([(day, 1)], S.DAILY_PARTIAL_SCHEMA), batch_id)
    log.write(spark.createDataFrame([(day, 1)], S.DAILY_PARTIAL_SCHEMA), 4)  # batch 4 replayed
    # A stopped attempt: data files without the commit marker.
    spark.createDataFrame([(day, 100)], S.DAILY_PARTIAL_SCHEMA).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{root}/log/group=2/batch_id=5/attempt=stopped")
    assert [tuple(r) for r in log.read().collect()] == [(day, 5)]


def test_settled_and_open_sessions_make_up_all_sessions(spark):
    rows = _rows()
    events = P.events(spark.createDataFrame(rows, PLAY_LOG_SCHEMA)).select("userId", "ts", "page")
    buckets = S.activity_buckets(events, 30 * MIN)
    settled, still_open = S.settle_sessions(buckets, lateness_ms=60 * MIN)
    assert settled.count() > 0 and still_open.count() > 0
    combined = _sorted(settled.unionByName(S.sessions_from_buckets(still_open)))
    assert combined == _sorted(S.sessions_from_buckets(buckets)) == _brute_sessions(rows, 30 * MIN)
    newest = max(r[15] for r in rows if r[17])
    assert all(s.session_end < datetime.datetime(1970, 1, 1) + datetime.timedelta(milliseconds=newest - 60 * MIN)
               for s in settled.collect())


def test_interval_ms():
    assert S.interval_ms("7 days") == 7 * 86_400_000 and S.interval_ms("30 minutes") == 30 * MIN
    assert S.interval_ms("1 hour") == 60 * MIN


def test_recommended_state_store_gives_the_same_answer(spark):
    from starloom.session import RECOMMENDED_CONF
    keys = [k for k in RECOMMENDED_CONF if k.startswith("spark.sql.streaming.")]
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, RECOMMENDED_CONF[k])
        rows = _rows()
        root = _run(spark, rows, lambda inbox, ck, r: S.start_daily_plays_stream(spark, inbox, f"{r}/daily", ck))
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    batch = P.plays_per_day(P.plays(spark.createDataFrame(rows, PLAY_LOG_SCHEMA)))
    assert _sorted(S.read_daily_plays(spark, f"{root}/daily")) == _sorted(batch)
    # RocksDB with changelog checkpoints leaves .changelog files in the state
    # folder (the default heap store writes .delta files).
    state_files = [f for _, _, fs in os.walk(f"{root}/checkpoint/state") for f in fs]
    assert any(f.endswith(".changelog") for f in state_files)


def _exact_hourly_listeners(rows):
    hours = {}
    for r in rows:
        user, page, ts = r[17], r[10], r[15]
        if page == "NextSong" and user:
            hour = datetime.datetime(1970, 1, 1) + datetime.timedelta(milliseconds=ts - ts % 3_600_000)
            hours.setdefault(hour, set()).add(user)
    return {h: len(u) for h, u in hours.items()}


def test_hourly_listeners_stream_counts_late_and_repeated_rows(spark):
    rows = _rows() + [
        _row("8", DAY0 + 11 * MIN),                                  # second listener in the first hour
        _row("8", DAY0 + 11 * MIN, day=datetime.date(2024, 6, 3)),   # delivered again, two days later
        _row("9", DAY0 + 59 * MIN, day=datetime.date(2024, 6, 3)),   # late row for the first hour
    ]
    root = _run(spark, rows, lambda inbox, ck, root: S.start_hourly_listeners_stream(
        spark, inbox, f"{root}/hourly", ck, group_size=2))
    got = {r.play_hour: r.listeners for r in S.read_hourly_listeners(spark, f"{root}/hourly").collect()}
    assert got == _exact_hourly_listeners(rows)
    assert got[datetime.datetime(2024, 6, 1, 0, 0)] == 3
