"""Web-log, posts, inventory and ticket reports against independent SQL."""

import pytest
from pyspark.sql import Row

from starloom.plans import inventory as I
from starloom.plans import posts as PO
from starloom.plans import weblog as W
from starloom.operators.text import parse_access_log
from tests.oracle import assert_same

CASES = [
    (W.run_access_log_ingest, W.ACCESS_LOG_INGEST_SQL),
    (W.run_top_requests, W.TOP_REQUESTS_SQL),
    (PO.run_post_fields, PO.POST_FIELDS_SQL),
    (PO.run_word_count, PO.WORD_COUNT_SQL),
    (I.run_table_counts, I.TABLE_COUNTS_SQL),
    (I.run_describe_columns, I.DESCRIBE_COLUMNS_SQL),
    (I.run_event_props_columns, I.EVENT_PROPS_COLUMNS_SQL),
    (I.run_ticket_price_summary, I.TICKET_PRICE_SUMMARY_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, run, sql):
    source = request.getfixturevalue(which)
    assert_same(run(spark, source), sql, source)


def test_log_line_rules(spark):
    # Made-up log lines: one per rule of the format.
    lines = spark.createDataFrame([Row(value=v) for v in [
        'h1 - - [01/Jul/2024:00:30:00 -0400] "GET /a?q=1 HTTP/1.0" 200 -',
        'h2 id bob [31/Jul/2024:23:00:00 +0130] "POST /b" 404 17 "ref" "agent"',
        'h3 - - [01/Jul/2024:00:30:00 -0400] "GET /a HTTP/1.0" 2000 5',
        'junk', '',
        'h4 - - [01/Jul/2024:00:30:00 -0400] "GET /a HTTP/1.0" 200',
    ]])
    rows = parse_access_log(lines).collect()
    valid = [r for r in rows if r.is_valid]
    assert [r.host for r in valid] == ["h1", "h2"]
    a, b = valid
    assert a.content_size == 0 and a.protocol == "HTTP/1.0" and a.endpoint == "/a?q=1"
    assert str(a.ts) == "2024-07-01 04:30:00"
    assert b.protocol is None and b.user_id == "bob" and b.content_size == 17 and str(b.ts) == "2024-07-31 21:30:00"


def test_largest_responses_sort_numerically(spark, sf01):
    rows = W.run_largest_responses(spark, sf01).collect()
    sizes = [r.content_size for r in rows]
    assert sizes == sorted(sizes, reverse=True) and [r.rank for r in rows] == list(range(1, len(rows) + 1))
    top_size = spark.read.parquet(f"{sf01}/access_log_lines.parquet")
    best = W.requests(top_size).agg({"content_size": "max"}).collect()[0][0]
    assert sizes[0] == best


def test_quarantine_keeps_every_line(spark, sf01):
    from starloom.session import new_run_dir
    lines = spark.read.parquet(f"{sf01}/access_log_lines.parquet")
    out = W.ingest_access_log(lines, new_run_dir(spark, "test_access_log"))
    assert out["requests"].count() + out["quarantine"].count() == lines.count()
    counts = {r.is_valid: r.lines for r in out["counts"].collect()}
    assert counts[False] == out["quarantine"].count()


def test_proper_nouns_counted(spark):
    # Made-up post titles.
    posts = spark.createDataFrame([Row(kind="t3", data=Row(id="1", title="Alice met Bob in Paris")),
                                   Row(kind="t3", data=Row(id="2", title="Bob likes tea"))])
    got = {r.word: r["count"] for r in PO.post_noun_extract(posts).collect()}
    assert got == {"Alice": 1, "Bob": 2, "Paris": 1}


def test_proper_nouns_leave_out_function_words(spark):
    # Made-up post titles with punctuation and words that only open a title.
    titles = ["Why does Paris, sleep?", "TIL (Paris) has cats", "Ask: U.S. rain", "", None]
    posts = spark.createDataFrame([(("t" + str(i), t),) for i, t in enumerate(titles)], "data struct<id: string, title: string>")
    assert {r.word: r["count"] for r in PO.post_noun_extract(posts).collect()} == {"Paris": 2, "U.S.": 1}
    lexicon = spark.createDataFrame([("cats", "NNPS"), ("paris", "NN")], "word string, tag string")
    assert {r.word: r["count"] for r in PO.post_noun_extract(posts, lexicon).collect()} == {"cats": 1, "U.S.": 1}
