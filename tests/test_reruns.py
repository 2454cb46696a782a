"""Loads that run more than once into one target, on small hand-made rows."""

import datetime

import pytest
from pyspark.sql import functions as F

from starloom.operators.quality import DataQualityError, check_expected, gate
from starloom.operators.text import parse_access_log
from starloom.plans import loads, normalize, plays, weblog
from starloom.session import new_run_dir
from starloom.sources.tables import PLAY_LOG_SCHEMA, SONG_CATALOG_SCHEMA, read_table

TS = 1710000000000


def play(**changes):
    row = dict(artist="A", auth="Logged In", firstName="Ann", gender="F", itemInSession=0, lastName="Lee", length=200.0,
               level="free", location="X, NY", method="PUT", page="NextSong", registration=1.0, sessionId=5, song="S",
               status=200, ts=TS, userAgent="agent", userId="7", file_date=datetime.date(2024, 3, 9))
    return tuple((row | changes).values())


def log_of(spark, *rows):
    return spark.createDataFrame(list(rows), PLAY_LOG_SCHEMA)


def catalog_of(spark, *songs):
    return spark.createDataFrame([(1, f"AR{s}", None, None, "", "A", f"SO{s}", s, 200.0, 2000) for s in songs],
                                 SONG_CATALOG_SCHEMA)


def test_warehouse_keeps_new_play_of_a_stored_second(spark):
    target, catalog = new_run_dir(spark, "test"), catalog_of(spark, "S")
    one, both = log_of(spark, play()), log_of(spark, play(), play(itemInSession=1, song="T"))
    assert loads.load_play_warehouse(spark, one, catalog, target)["songplays"].count() == 1
    again = loads.load_play_warehouse(spark, both, catalog, target)["songplays"]
    fresh = loads.load_play_warehouse(spark, both, catalog, new_run_dir(spark, "test"))["songplays"]
    assert sorted(map(str, again.collect())) == sorted(map(str, fresh.collect()))
    assert loads.load_play_warehouse(spark, both, catalog, target)["songplays"].count() == 2


def test_incremental_star_adds_new_songs(spark):
    target = new_run_dir(spark, "test")
    second = play(ts=TS + 86_400_000, file_date=datetime.date(2024, 3, 10))
    loads.load_star_incrementally(spark, log_of(spark, play()), catalog_of(spark, "S"), target)
    star = loads.load_star_incrementally(spark, log_of(spark, play(), second), catalog_of(spark, "S", "T"), target)
    assert sorted(r.song_id for r in star["songs"].collect()) == ["SOS", "SOT"]
    assert sorted(r.artist_id for r in star["artists"].collect()) == ["ARS", "ART"]


def test_impossible_log_lines_are_invalid(spark):
    # Made-up lines: only the first is a possible request.
    line = 'h - - [{}:10:00:00 -0400] "GET /a HTTP/1.0" 200 {}'
    rows = [(line.format(d, s),) for d, s in (("01/Jul/2024", "12"), ("31/Feb/2024", "12"), ("31/Foo/2024", "12"),
                                              ("01/Jul/2024", "9" * 20))]
    parsed = parse_access_log(spark.createDataFrame(rows, "value string")).collect()
    assert [r.is_valid for r in parsed] == [True, False, False, False]
    assert parsed[0].ts == datetime.datetime(2024, 7, 1, 14) and parsed[0].content_size == 12
    assert all(r.host is None for r in parsed[1:]) and [r.line for r in parsed] == [r[0] for r in rows]


def test_expected_values_of_any_kind(spark):
    one = spark.range(1)
    report = check_expected({"text": (one.select(F.lit("nonempty")), "nonempty"), "number": (one.select(F.lit(3)), 3),
                             "null": (one.select(F.lit(None).cast("int")), None), "empty": (one.where("false"), 0),
                             "other": (one.select(F.lit("x")), "y")})
    assert {r["check"]: r.passed for r in report.collect()} == {
        "text": True, "number": True, "null": True, "empty": False, "other": False}
    with pytest.raises(DataQualityError):
        gate(report)


def test_backfill_reads_only_its_months(spark):
    outside = play(ts=TS + 40 * 86_400_000)
    table = loads.backfill_months(log_of(spark, play(), outside), catalog_of(spark, "S"), new_run_dir(spark, "test"),
                                  "2024-03", "2024-03")
    assert [r.month for r in table.collect()] == [3]


def test_loads_can_be_repeated_into_one_target(spark, odd):
    log, catalog = plays.load_log(spark, odd), plays.load_catalog(spark, odd)
    lines = read_table(spark, odd, "access_log_lines")
    for load, rows, name in ((weblog.ingest_access_log, lines, "requests"), (normalize.normalize_catalog, catalog, "songs"),
                             (normalize.normalize_events, log, "events")):
        target = new_run_dir(spark, "test")
        first, again = load(rows, target)[name], load(rows, target)[name]
        assert first.count() == again.count() > 0 and first.exceptAll(again).count() == 0
