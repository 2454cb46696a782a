"""Loading the play star: lake build, checked warehouse load, incremental
file-by-file load, monthly backfill and query-first keyed tables.

Every job writes below a target folder it is given.  The ``run_*`` entry
points make a fresh folder under the cluster's shared checkpoint folder for
each run, so a run never touches another run's output.
"""

from __future__ import annotations

import time
import uuid
from datetime import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.scalars import as_int, hash_key
from starloom.functions.time import from_epoch_ms
from starloom.operators.layout import LookupTable, key_lookup, query_table, spread_by_folder, store_lookup_table, write_layout
from starloom.operators.merges import first_per_key, last_per_key, surrogate_key, upsert_columns, upsert_last
from starloom.operators.quality import check_expected, check_has_rows, check_not_null, gate, table_checks, union_checks
from starloom.plans import plays as P
from starloom.session import new_run_dir, new_version
from starloom.sources.files import consolidate_csv, write_parquet
from starloom.sources.sql import sql_views
from starloom.sources.store import StepStore, path_exists
from starloom.sources.tables import read_table

SONGPLAY_COLUMNS = ["songplay_id", *P.FACT_COLUMNS]


# --------------------------------------------------------------------------- lake

def write_play_lake(spark: SparkSession, log: DataFrame, catalog: DataFrame, target: str) -> str:
    """Write the five-table play star as Parquet under ``target`` and return
    the folder that holds the tables.

    songs are partitioned by year and artist, time and songplays by year
    and month.  Each load is a new version below ``target`` that replaces the
    one before as a whole, so a rerun gives the same lake.
    The distinct plays feed three tables and are cached for the run.
    """
    target = new_version(target)
    play_rows = P.plays(log).persist()
    try:
        # Songs are partitioned by year and artist, so there are many small
        # folders; hashing rows on those columns first makes one task write
        # each folder, one file per folder instead of one per task, and a
        # folder larger than a file's worth of rows is salted over several
        # tasks, so a hot artist does not land on one writer.  The
        # partition count is given explicitly: adaptive execution would
        # otherwise merge the (small) shuffle output into a few tasks and
        # write thousands of folders one after another.  Plays, with only a
        # few month folders, are not repartitioned that way (a month would
        # land in one task).
        writers = int(spark.conf.get("spark.sql.shuffle.partitions"))
        songs = spread_by_folder(P.dim_songs(catalog), ["year", "artist_id"], writers, salt_of="song_id")
        write_parquet(songs, f"{target}/songs", ["year", "artist_id"])
        write_parquet(P.dim_artists(catalog), f"{target}/artists")
        write_parquet(P.dim_users(play_rows), f"{target}/users")
        time = P.dim_time(play_rows)
        write_parquet(time, f"{target}/time", ["year", "month"])
        fact = P.songplays(play_rows, catalog).withColumns(
            {"year": F.year("start_time"), "month": F.month("start_time")})
        fact = fact.withColumn("songplay_id", F.monotonically_increasing_id())
        write_parquet(fact.select("songplay_id", *P.FACT_COLUMNS, "year", "month"), f"{target}/songplays",
                      ["year", "month"])
    finally:
        play_rows.unpersist()
    return target


def build_play_lake(spark: SparkSession, log: DataFrame, catalog: DataFrame, target: str) -> dict[str, DataFrame]:
    """Write the play star as ``write_play_lake`` does and return all five
    tables read back.  Opening songs lists a folder per artist and year, so a
    job that needs other tables only opens those itself."""
    lake = write_play_lake(spark, log, catalog, target)
    return {n: spark.read.parquet(f"{lake}/{n}") for n in ["songs", "artists", "users", "time", "songplays"]}


LAKE_SONGPLAYS_COLUMNS = ["songplay_id", *P.FACT_COLUMNS, "year", "month"]


def run_play_lake_build(spark: SparkSession, source: str) -> DataFrame:
    lake = write_play_lake(spark, P.load_log(spark, source), P.load_catalog(spark, source),
                           new_run_dir(spark, "play_lake"))
    return spark.read.parquet(f"{lake}/songplays").select(*LAKE_SONGPLAYS_COLUMNS)


# --------------------------------------------------------------------------- warehouse

def warehouse_fact(play_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """The keyed fact: songplay_id is the MD5 of session id and start second,
    so a reload produces the same ids."""
    return _hashed_fact(play_rows, catalog).select("songplay_id", *P.FACT_COLUMNS)


def _hashed_fact(play_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """The fact with ``event_hash``, which tells plays apart that share a
    session and second."""
    event = F.md5(F.to_json(F.struct(*P.EVENT_COLUMNS)))
    fact = P.match_catalog(P.play_rows_with_keys(play_rows.withColumn("event_hash", event)), catalog).select(
        "event_hash", "start_time", "user_id", "level", "song_id", "artist_id", F.col("sessionId").alias("session_id"),
        "location", F.col("userAgent").alias("user_agent"))
    key = hash_key(F.col("session_id"), F.date_format("start_time", "yyyy-MM-dd HH:mm:ss"))
    return fact.select(key.alias("songplay_id"), *P.FACT_COLUMNS, "event_hash")


def warehouse_users(play_rows: DataFrame) -> DataFrame:
    """Distinct (user, names, gender, level) rows of plays by known users."""
    rows = play_rows.withColumn("user_id", as_int("userId")).where(F.col("user_id").isNotNull())
    return rows.select("user_id", F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
                       "gender", "level").distinct()


def load_play_warehouse(spark: SparkSession, log: DataFrame, catalog: DataFrame, target: str) -> dict[str, DataFrame]:
    """Stage both inputs, load the fact without duplicating plays already
    stored, replace the four dimensions, then gate on quality checks.

    Each load is a new committed step of a ``StepStore``: the fact step
    holds only plays whose event is not stored yet, so rerunning the same
    input adds nothing and a new play of a known session and second is kept; dimension steps are whole replacements.  The checks run
    on the written tables, and a failure raises after the report is
    written.
    """
    store = StepStore(spark, target)
    done = store.committed_steps()
    step = (done[-1][0] + 1) if done else 1
    attempt = store.new_attempt()
    staged_log, staged_catalog = f"{target}/staging/{attempt}/play_log", f"{target}/staging/{attempt}/song_catalog"
    log.write.mode("errorifexists").parquet(staged_log)
    catalog.write.mode("errorifexists").parquet(staged_catalog)
    log = spark.read.parquet(staged_log)
    catalog = spark.read.parquet(staged_catalog)

    # The distinct plays feed the fact, users and time loads; kept once for the
    # run instead of de-duplicating the log three times.
    play_rows = P.plays(log).persist()
    fact_schema = T.StructType([T.StructField("songplay_id", T.StringType()), T.StructField("start_time", T.TimestampNTZType()),
                                T.StructField("user_id", T.IntegerType()), T.StructField("level", T.StringType()),
                                T.StructField("song_id", T.StringType()), T.StructField("artist_id", T.StringType()),
                                T.StructField("session_id", T.LongType()), T.StructField("location", T.StringType()),
                                T.StructField("user_agent", T.StringType())])
    stored = store.read("songplays", fact_schema)
    known = store.read("songplays", T.StructType([T.StructField("event_hash", T.StringType())])).distinct()
    fresh = _hashed_fact(play_rows, catalog).join(known, "event_hash", "left_anti")
    store.write("songplays", step, attempt, fresh.select(*SONGPLAY_COLUMNS, "event_hash"))
    dims = {"users": warehouse_users(play_rows), "songs": P.dim_songs(catalog), "artists": P.dim_artists(catalog),
            "time": P.dim_time(play_rows)}
    try:
        for name, df in dims.items():
            store.write(name, step, attempt, df)
    finally:
        play_rows.unpersist()

    def written(name):
        return spark.read.parquet(f"{target}/{name}/step={step}/attempt={attempt}")

    fact_all = stored.unionByName(written("songplays").select(*SONGPLAY_COLUMNS))
    tables = {"songplays": fact_all, **{n: written(n) for n in dims}}
    report = union_checks([
        *[check_has_rows(df, name) for name, df in tables.items()],
        check_not_null(fact_all, "songplays", ["songplay_id", "start_time"]),
        check_not_null(tables["users"], "users", ["user_id"]),
        check_not_null(tables["songs"], "songs", ["song_id"]),
        check_not_null(tables["artists"], "artists", ["artist_id"]),
        check_not_null(tables["time"], "time", ["start_time"]),
    ])
    report.write.mode("errorifexists").parquet(f"{target}/_quality_report/step={step}/attempt={attempt}")
    gate(spark.read.parquet(f"{target}/_quality_report/step={step}/attempt={attempt}"))
    store.commit(step, attempt, [])
    tables["songplays"] = store.read("songplays", fact_schema)
    return tables


def run_play_warehouse_load(spark: SparkSession, source: str) -> DataFrame:
    tables = load_play_warehouse(spark, P.load_log(spark, source), P.load_catalog(spark, source),
                                 new_run_dir(spark, "play_warehouse"))
    return tables["songplays"]


# --------------------------------------------------------------------------- incremental star

USERS_SCHEMA = T.StructType([T.StructField("user_id", T.IntegerType()), T.StructField("first_name", T.StringType()),
                             T.StructField("last_name", T.StringType()), T.StructField("gender", T.StringType()),
                             T.StructField("level", T.StringType())])


def load_star_incrementally(spark: SparkSession, log: DataFrame, catalog: DataFrame, target: str,
                            files_per_step: int = 7, max_steps: int | None = None) -> dict[str, DataFrame]:
    """Load daily files (rows sharing ``file_date``) in date order into a
    persistent star, ``files_per_step`` files per committed step.

    Users follow insert-on-new-key and update-on-conflict rules: names and
    gender come from a user's first loaded play, level from the last; within
    a step plays load by (file_date, ts, itemInSession), so any grouping of
    files into steps gives the same tables.  Songs, artists and time rows
    are inserted only for new keys; plays are appended with a serial id.
    A stopped run resumes from the first file not committed.  ``max_steps``
    stops early after that many steps (a planned stop).
    """
    store = StepStore(spark, target)
    # The list of daily files (one row per file) is small and drives the loop.
    loaded = {r.d for r in store.commits().select(F.explode("files").alias("d")).collect()}
    files = [r.file_date for r in log.select("file_date").distinct().orderBy("file_date").collect()]
    pending = [f for f in files if f not in loaded]
    done = store.committed_steps()
    step = (done[-1][0] + 1) if done else 1
    song_schema = T.StructType([T.StructField(c, t) for c, t in [("song_id", T.StringType()), ("title", T.StringType()),
                               ("artist_id", T.StringType()), ("year", T.IntegerType()), ("duration", T.DoubleType())]])
    artist_schema = T.StructType([T.StructField(c, t) for c, t in [("artist_id", T.StringType()), ("name", T.StringType()),
                                 ("location", T.StringType()), ("latitude", T.DoubleType()), ("longitude", T.DoubleType())]])
    time_schema = T.StructType([T.StructField("start_time", T.TimestampNTZType())] +
                               [T.StructField(c, T.IntegerType()) for c in ["hour", "day", "week", "month", "year", "weekday"]])
    play_schema = T.StructType([T.StructField("songplay_id", T.LongType()), T.StructField("start_time", T.TimestampNTZType()),
                                T.StructField("user_id", T.IntegerType()), T.StructField("level", T.StringType()),
                                T.StructField("song_id", T.StringType()), T.StructField("artist_id", T.StringType()),
                                T.StructField("session_id", T.LongType()), T.StructField("location", T.StringType()),
                                T.StructField("user_agent", T.StringType())])
    taken = 0
    while pending and (max_steps is None or taken < max_steps):
        chunk, pending = pending[:files_per_step], pending[files_per_step:]
        attempt = store.new_attempt()
        rows = log.where(F.col("file_date").isin(chunk) & (F.col("page") == "NextSong"))
        order = ["file_date", "ts", "itemInSession"]
        batch_users = P.user_rows(rows).select(*P.USER_COLUMNS, *order)
        users = upsert_columns(store.read("users", USERS_SCHEMA, latest_only=True), batch_users, ["user_id"],
                               ["level"], order)
        store.write("users", step, attempt, users)
        songs = first_per_key(P.dim_songs(catalog), ["song_id"], ["title", "artist_id", "year", "duration"])
        store.write("songs", step, attempt,
                    songs.join(store.read("songs", song_schema).select("song_id"), "song_id", "left_anti"))
        artists = first_per_key(P.dim_artists(catalog), ["artist_id"], ["name", "location", "latitude", "longitude"])
        store.write("artists", step, attempt,
                    artists.join(store.read("artists", artist_schema).select("artist_id"), "artist_id", "left_anti"))
        play_rows = rows.select(*P.EVENT_COLUMNS, "file_date")
        times = P.dim_time(play_rows).join(store.read("time", time_schema).select("start_time"), "start_time", "left_anti")
        store.write("time", step, attempt, times)
        matched = P.match_catalog(P.play_rows_with_keys(play_rows), catalog).select(
            *order, "start_time", "user_id", "level", "song_id", "artist_id", F.col("sessionId").alias("session_id"),
            "location", F.col("userAgent").alias("user_agent"))
        # One aggregate row: the largest id stored so far.
        offset = store.read("songplays", play_schema).agg(F.coalesce(F.max("songplay_id"), F.lit(0))).collect()[0][0]
        keyed = surrogate_key(matched, "songplay_id", order_by=[*order, "song_id", "artist_id"], start=offset + 1)
        store.write("songplays", step, attempt, keyed.select(*[f.name for f in play_schema.fields]))
        store.commit(step, attempt, chunk)
        step += 1
        taken += 1
    return {"users": store.read("users", USERS_SCHEMA, latest_only=True),
            "songs": store.read("songs", song_schema), "artists": store.read("artists", artist_schema),
            "time": store.read("time", time_schema), "songplays": store.read("songplays", play_schema)}


def run_play_star_incremental_load(spark: SparkSession, source: str) -> DataFrame:
    return load_star_incrementally(spark, P.load_log(spark, source), P.load_catalog(spark, source),
                                   new_run_dir(spark, "play_star"), files_per_step=31)["users"]


# --------------------------------------------------------------------------- monthly backfill

BACKFILL_COLUMNS = [*P.FACT_COLUMNS, "year", "month"]
P_SCHEMA_BACKFILL = T.StructType([
    T.StructField("start_time", T.TimestampNTZType()), T.StructField("user_id", T.IntegerType()),
    T.StructField("level", T.StringType()), T.StructField("song_id", T.StringType()),
    T.StructField("artist_id", T.StringType()), T.StructField("session_id", T.LongType()),
    T.StructField("location", T.StringType()), T.StructField("user_agent", T.StringType()),
    T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())])


def _months(first: str, last: str) -> list[tuple[int, int]]:
    y, m = map(int, first.split("-"))
    ly, lm = map(int, last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


MANIFEST_SCHEMA = T.StructType([T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
                                T.StructField("loaded_at", T.LongType()), T.StructField("attempt", T.StringType())])


def read_backfilled(spark: SparkSession, target: str) -> DataFrame:
    """The current content of a backfilled table: for every month, the rows
    of the latest load that covered it (the manifest has one row per month
    and load, so it stays small)."""
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{target}/_manifest")
    current = manifest.groupBy("year", "month").agg(F.max_by("attempt", "loaded_at").alias("attempt")).collect()
    by_attempt: dict[str, list[tuple[int, int]]] = {}
    for r in current:
        by_attempt.setdefault(r.attempt, []).append((r.year, r.month))
    parts = []
    for attempt, months in by_attempt.items():
        path = f"{target}/data/attempt={attempt}"
        if not path_exists(spark, path):
            continue
        df = spark.read.schema(P_SCHEMA_BACKFILL).parquet(path)
        keep = F.lit(False)
        for y, m in months:
            keep = keep | ((F.col("year") == y) & (F.col("month") == m))
        parts.append(df.where(keep).select(*BACKFILL_COLUMNS))
    if not parts:
        return spark.createDataFrame([], P_SCHEMA_BACKFILL)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def backfill_months(log: DataFrame, catalog: DataFrame, target: str, first: str = "2024-03",
                    last: str = "2024-05") -> DataFrame:
    """Load the plays of every month from ``first`` to ``last`` (inclusive,
    ``yyyy-MM``) into ``target``, partitioned by year and month.

    One job loads the whole range; a play belongs to the month of its start
    time, whatever file delivered it.  The rows go to a new load folder and
    a manifest then names that load as current for each month of the range
    -- including months that now have no rows.  Months outside the range
    keep their earlier load, rerunning a month gives the same table, and a
    run stopped before its manifest is written changes nothing.  Earlier
    loads are never deleted.
    """
    spark = log.sparkSession
    attempt = uuid.uuid4().hex
    start = F.lit(f"{first}-01").cast("date")
    end = F.add_months(F.lit(f"{last}-01").cast("date"), 1)
    # Bounds on the raw epoch reach the scan, so a month reads that month.
    year, month = map(int, last.split("-"))
    after = f"{year + month // 12}-{month % 12 + 1:02d}"
    since, until = (int(datetime.fromisoformat(f"{m}-01T00:00:00+00:00").timestamp() * 1000) for m in (first, after))
    log = log.where((F.col("ts") >= since) & (F.col("ts") < until))
    fact = P.songplays(P.plays(log), catalog)
    in_range = (F.to_date("start_time") >= start) & (F.to_date("start_time") < end)
    fact = fact.where(in_range).withColumns({"year": F.year("start_time"), "month": F.month("start_time")})
    fact.select(*BACKFILL_COLUMNS).write.mode("errorifexists").partitionBy("year", "month").parquet(
        f"{target}/data/attempt={attempt}")
    stamp = time.time_ns()
    months = [(y, m, stamp, attempt) for y, m in _months(first, last)]
    spark.createDataFrame(months, MANIFEST_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(
        f"{target}/_manifest/attempt={attempt}")
    return read_backfilled(spark, target)


def run_monthly_backfill(spark: SparkSession, source: str) -> DataFrame:
    return backfill_months(P.load_log(spark, source), P.load_catalog(spark, source),
                           new_run_dir(spark, "monthly_backfill"))


# --------------------------------------------------------------------------- keyed lookup tables

def _keyed_rows(log: DataFrame) -> DataFrame:
    return log.where(F.col("artist").isNotNull() & (F.col("artist") != ""))


KEYED_TABLES = {
    "sessions": (["sessionId"], ["itemInSession"], ["artist", "song", "length"]),
    "user_sessions": (["userId", "sessionId"], ["itemInSession"], ["artist", "song", "firstName", "lastName"]),
    "song_listeners": (["song"], ["userId"], ["firstName", "lastName"]),
}


def keyed_table(log: DataFrame, name: str) -> DataFrame:
    """One row per primary key of a keyed table: writing a row with an
    existing key replaces it, so the row last in (file_date, ts) wins."""
    partition, clustering, values = KEYED_TABLES[name]
    rows = _keyed_rows(log).select(*partition, *clustering, *values, "file_date", "ts")
    return last_per_key(rows, [*partition, *clustering], ["file_date", "ts"]).select(*partition, *clustering, *values)


def write_session_tables(log: DataFrame, target: str, buckets: int | None = None) -> dict[str, DataFrame]:
    """Write the three keyed tables, each bucketed on its partition key and
    sorted by its clustering columns.  Each load is a new version of all
    three, so a rerun replaces rows."""
    target = new_version(target)
    out = {}
    for name, (partition, clustering, _) in KEYED_TABLES.items():
        out[name] = query_table(keyed_table(log, name), f"{target}/{name}", partition, clustering, buckets)
    return out


def run_session_lookup_tables(spark: SparkSession, source: str) -> DataFrame:
    tables = write_session_tables(P.load_log(spark, source), new_run_dir(spark, "session_tables"))
    return tables["sessions"].select(F.col("sessionId").alias("session_id"),
                                     F.col("itemInSession").alias("item_in_session"), "artist", "song", "length")


LOOKUP_TABLES = {
    "sessions": LookupTable("play_sessions", *KEYED_TABLES["sessions"][:2], "sessionId"),
    "user_sessions": LookupTable("play_user_sessions", *KEYED_TABLES["user_sessions"][:2], "sessionId"),
    "song_listeners": LookupTable("play_song_listeners", *KEYED_TABLES["song_listeners"][:2], "song"),
}


def load_lookup_table(log: DataFrame, name: str, target: str, stored: DataFrame | None = None) -> DataFrame:
    """Write one keyed table under its fixed name.  With ``stored``, the table
    as loaded before, rows of ``log`` replace stored rows with their key."""
    new = keyed_table(log, name)
    table = LOOKUP_TABLES[name]
    if stored is not None:
        new = upsert_last(stored, new, [*table.partition_key, *table.clustering], [])
    return store_lookup_table(new, table, target)


def look_up(stored: DataFrame, name: str, **equals) -> DataFrame:
    """Rows of a keyed table by its key; one bucket is read."""
    return key_lookup(stored, LOOKUP_TABLES[name].partition_key, LOOKUP_TABLES[name].clustering, **equals)


def session_item(sessions: DataFrame, session_id: int = 1, item_in_session: int = 0) -> DataFrame:
    """Artist, song and length at one position of one session."""
    return look_up(sessions, "sessions", sessionId=session_id, itemInSession=item_in_session).select("artist", "song", "length")


def session_playlist(user_sessions: DataFrame, user: str = "880001", session_id: int | None = None) -> DataFrame:
    """A user's session in play order with the user's name; by default the
    user's first session."""
    if session_id is None:
        session_id = user_sessions.where(F.col("userId") == user).agg(F.min("sessionId")).first()[0]
    return look_up(user_sessions, "user_sessions", userId=user, sessionId=session_id).select(
        F.col("itemInSession").alias("item_in_session"), "artist", "song",
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"))


def most_played_title(log: DataFrame) -> str | None:
    """The title with the most NextSong rows, the smallest of equals."""
    counts = log.where((F.col("page") == "NextSong") & F.col("song").isNotNull()).groupBy("song").count()
    best = counts.orderBy(F.desc("count"), "song").first()
    return best and best["song"]


def song_listeners(listeners: DataFrame, song: str | None) -> DataFrame:
    """Every user who played a song title, with the name on the user's last row."""
    return look_up(listeners, "song_listeners", song=song).select(
        F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"))


def run_session_item(spark: SparkSession, source: str) -> DataFrame:
    return session_item(load_lookup_table(P.load_log(spark, source), "sessions", new_run_dir(spark, "sessions")))


def run_session_playlist(spark: SparkSession, source: str) -> DataFrame:
    return session_playlist(load_lookup_table(P.load_log(spark, source), "user_sessions", new_run_dir(spark, "user_sessions")))


def run_song_listeners(spark: SparkSession, source: str) -> DataFrame:
    log = P.load_log(spark, source)
    return song_listeners(load_lookup_table(log, "song_listeners", new_run_dir(spark, "song_listeners")), most_played_title(log))


# --------------------------------------------------------------------------- consolidated CSV

EVENT_CSV_COLUMNS = ["artist", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location",
                     "sessionId", "song", "userId"]


def run_event_csv_consolidate(spark: SparkSession, source: str) -> DataFrame:
    return consolidate_csv(spark, P.load_log(spark, source), f"{new_run_dir(spark, 'event_csv')}/events_csv",
                           EVENT_CSV_COLUMNS, "artist")


EVENT_CSV_CONSOLIDATE_SQL = "SELECT " + ", ".join(
    f"coalesce(CAST({c} AS VARCHAR), '') AS {c}" for c in EVENT_CSV_COLUMNS) + \
    " FROM play_log WHERE artist IS NOT NULL AND artist <> ''"


# --------------------------------------------------------------------------- layout

LINEITEM_COLUMNS = ["l_orderkey", "l_partkey", "l_suppkey", "l_linenumber", "l_quantity", "l_extendedprice",
                    "l_discount", "l_tax", "l_returnflag", "l_linestatus", "l_shipdate"]


def run_layout_rewrite(spark: SparkSession, source: str) -> DataFrame:
    lineitem = read_table(spark, source, "lineitem")
    return write_layout(lineitem, f"{new_run_dir(spark, 'layout')}/lineitem", style="key",
                        dist_key="l_orderkey", sort_key="l_shipdate").select(*LINEITEM_COLUMNS)


LAYOUT_REWRITE_SQL = "SELECT " + ", ".join(LINEITEM_COLUMNS) + " FROM lineitem"


# --------------------------------------------------------------------------- quality gate

def star_quality_report(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """The six fixed checks of the raw play inputs, one row each."""
    next_song = F.col("page") == "NextSong"
    log_checks = table_checks(log, "play_log", {
        "has_rows": (F.count(F.lit(1)), 1, True),
        "not_null_ts": (F.count_if(F.col("ts").isNull()), 0, False),
        "play_user": (F.count_if(next_song & (F.col("userId").isNull() | (F.col("userId") == ""))), 0, False),
    })
    cat_checks = table_checks(catalog, "song_catalog", {
        "has_rows": (F.count(F.lit(1)), 1, True),
        "unique_song_id": (F.count(F.lit(1)) - F.count_distinct("song_id"), 0, False),
    })
    keys = catalog.select(F.col("title").alias("__t"), F.col("artist_name").alias("__a"),
                          F.col("duration").alias("__d")).distinct()
    unmatched = log.where(next_song).join(
        keys, (F.col("song") == F.col("__t")) & (F.col("artist") == F.col("__a")) & (F.col("length") == F.col("__d")),
        "left_anti")
    match_check = table_checks(unmatched, "play_log", {"song_match": (F.count(F.lit(1)), 0, False)})
    return union_checks([log_checks, cat_checks, match_check])


STAR_QUALITY_GATE_SQL = """SELECT 'has_rows' AS "check", 'play_log' AS "table", count(*) AS observed, CAST(1 AS BIGINT) AS expected, count(*) >= 1 AS passed FROM play_log
UNION ALL SELECT 'has_rows', 'song_catalog', count(*), 1, count(*) >= 1 FROM song_catalog
UNION ALL SELECT 'not_null_ts', 'play_log', count(*) FILTER (WHERE ts IS NULL), 0, count(*) FILTER (WHERE ts IS NULL) = 0 FROM play_log
UNION ALL SELECT 'play_user', 'play_log', count(*), 0, count(*) = 0 FROM play_log WHERE page = 'NextSong' AND (userId IS NULL OR userId = '')
UNION ALL SELECT 'unique_song_id', 'song_catalog', count(*) - count(DISTINCT song_id), 0, count(*) - count(DISTINCT song_id) = 0 FROM song_catalog
UNION ALL SELECT 'song_match', 'play_log', count(*), 0, count(*) = 0 FROM play_log p WHERE page = 'NextSong' AND NOT EXISTS (
  SELECT 1 FROM song_catalog c WHERE c.title = p.song AND c.artist_name = p.artist AND c.duration = p.length)"""


def run_star_quality_gate(spark: SparkSession, source: str, enforce: bool = False) -> DataFrame:
    """Write the check report, then (with ``enforce``) fail when a check
    failed.  The report is returned either way."""
    target = new_run_dir(spark, "star_quality")
    star_quality_report(P.load_log(spark, source), P.load_catalog(spark, source)).write.parquet(target)
    report = spark.read.parquet(target)
    if enforce:
        gate(report)
    return report


SONG_CHECKS = ["SELECT CASE WHEN count(*) = 0 THEN 'empty' ELSE 'nonempty' END FROM songs",
               "SELECT count(*) FROM songs WHERE song_id IS NULL"]
SONG_ANSWERS = ["nonempty", 0]


def check_songs(songs: DataFrame, target: str, queries: Sequence[str] = SONG_CHECKS,
                expected: Sequence[object] = SONG_ANSWERS) -> DataFrame:
    """Run each query over the view ``songs`` and compare its first value with
    the expected one.  The report is written to ``target`` before a failed
    check raises."""
    if len(queries) != len(expected):
        raise ValueError(f"{len(queries)} queries but {len(expected)} expected values")
    spark = songs.sparkSession
    report = check_expected({str(n): (sql_views(spark, query, songs=songs), value)
                             for n, (query, value) in enumerate(zip(queries, expected), 1)})
    report.write.parquet(target)
    return gate(spark.read.parquet(target)).select(F.col("check").cast("int").alias("check_no"), "observed", "expected", "passed")


def run_star_expected_checks(spark: SparkSession, source: str) -> DataFrame:
    return check_songs(P.dim_songs(P.load_catalog(spark, source)), new_run_dir(spark, "song_checks"))


STAR_EXPECTED_CHECKS_SQL = """SELECT 1 AS check_no, CASE WHEN count(*) = 0 THEN 'empty' ELSE 'nonempty' END AS observed,
       'nonempty' AS expected, count(*) > 0 AS passed FROM song_catalog
UNION ALL SELECT 2, CAST(count(*) AS VARCHAR), '0', count(*) = 0 FROM song_catalog WHERE song_id IS NULL"""


# --------------------------------------------------------------------------- the same questions in SQL, for tests

WAREHOUSE_FACT_SQL = f"""WITH {P.SONGPLAYS_CTE}
SELECT md5(CAST(session_id AS VARCHAR) || strftime(start_time, '%Y-%m-%d %H:%M:%S')) AS songplay_id, start_time, user_id,
       level, song_id, artist_id, session_id, location, user_agent FROM f"""

MONTHLY_BACKFILL_SQL = f"""WITH {P.SONGPLAYS_CTE}
SELECT start_time, user_id, level, song_id, artist_id, session_id, location, user_agent,
       CAST(year(start_time) AS INT) AS year, CAST(month(start_time) AS INT) AS month
FROM f WHERE start_time >= TIMESTAMP '2024-03-01' AND start_time < TIMESTAMP '2024-06-01'"""

LAKE_SONGPLAYS_SQL = f"""WITH {P.SONGPLAYS_CTE}
SELECT start_time, user_id, level, song_id, artist_id, session_id, location, user_agent,
       CAST(year(start_time) AS INT) AS year, CAST(month(start_time) AS INT) AS month FROM f"""

INCREMENTAL_USERS_SQL = """WITH r AS (
  SELECT TRY_CAST(userId AS INTEGER) AS user_id, firstName, lastName, gender, level, file_date, ts, itemInSession
  FROM play_log WHERE page = 'NextSong' AND TRY_CAST(userId AS INTEGER) IS NOT NULL)
SELECT user_id, arg_min(firstName, (file_date, ts, itemInSession)) AS first_name,
       arg_min(lastName, (file_date, ts, itemInSession)) AS last_name,
       arg_min(gender, (file_date, ts, itemInSession)) AS gender,
       arg_max(level, (file_date, ts, itemInSession)) AS level FROM r GROUP BY user_id"""

SESSION_TABLE_SQL = """SELECT sessionId AS session_id, itemInSession AS item_in_session,
       arg_max(artist, (file_date, ts)) AS artist, arg_max(song, (file_date, ts)) AS song,
       arg_max(length, (file_date, ts)) AS length
FROM play_log WHERE artist IS NOT NULL AND artist <> '' GROUP BY sessionId, itemInSession"""

SESSION_ITEM_SQL = """SELECT arg_max(artist, (file_date, ts)) AS artist, arg_max(song, (file_date, ts)) AS song,
       arg_max(length, (file_date, ts)) AS length
FROM play_log WHERE artist IS NOT NULL AND artist <> '' AND sessionId = 1 AND itemInSession = 0
HAVING count(*) > 0"""

SONG_LISTENERS_SQL = """WITH top AS (SELECT song FROM play_log WHERE page = 'NextSong' AND song IS NOT NULL
                     GROUP BY song ORDER BY count(*) DESC, song LIMIT 1)
SELECT userId AS user_id, arg_max(firstName, (file_date, ts)) AS first_name, arg_max(lastName, (file_date, ts)) AS last_name
FROM play_log WHERE artist IS NOT NULL AND artist <> '' AND song = (SELECT song FROM top) GROUP BY userId"""

SESSION_PLAYLIST_SQL = """WITH s AS (SELECT min(sessionId) AS sid FROM play_log
                  WHERE userId = '880001' AND artist IS NOT NULL AND artist <> '')
SELECT itemInSession AS item_in_session, arg_max(artist, (file_date, ts)) AS artist, arg_max(song, (file_date, ts)) AS song,
       arg_max(firstName, (file_date, ts)) AS first_name, arg_max(lastName, (file_date, ts)) AS last_name
FROM play_log WHERE userId = '880001' AND sessionId = (SELECT sid FROM s) AND artist IS NOT NULL AND artist <> ''
GROUP BY itemInSession ORDER BY item_in_session"""
