"""Clickstream model of a music-streaming service.

The raw play log holds one row per logged page event.  A daily file can be
delivered twice and rows can arrive days late, so the *events* of the
service are the play-log rows with the delivery day (``file_date``) removed
and exact repeats collapsed; *plays* are events on the ``NextSong`` page.
Times are epoch milliseconds read as UTC.

The reports here are grouped counts over plays or events.  Every group-by is
a partial aggregate, so a user or artist holding a large share of the rows is
reduced on the map side; per-user orderings use the time-bucketed windows of
``starloom.operators.windows`` so no single task receives a hot user's whole
timeline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.scalars import as_int, hash_key
from starloom.functions.time import date_parts, from_epoch_ms, utc_date_of_ms
from starloom.operators import aggregates, ordering, windows
from starloom.operators.merges import first_per_key, insert_missing, last_per_key
from starloom.sources.tables import read_table

EVENT_COLUMNS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location",
    "method", "page", "registration", "sessionId", "song", "status", "ts", "userAgent", "userId",
]


# --------------------------------------------------------------------------- inputs

def events(play_log: DataFrame, page: str | None = None) -> DataFrame:
    """Distinct events: play-log rows without their delivery day, repeats
    collapsed.  With ``page`` only that page's events are kept (the filter
    runs before the de-duplication and reaches the Parquet scan)."""
    src = play_log if page is None else play_log.where(F.col("page") == page)
    return src.select(*EVENT_COLUMNS).dropDuplicates()


def plays(play_log: DataFrame) -> DataFrame:
    """Distinct ``NextSong`` events."""
    return events(play_log, page="NextSong")


def logged_in(df: DataFrame) -> Column:
    return F.col("userId").isNotNull() & (F.col("userId") != "")


def load_log(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "play_log", declared=True)


def load_catalog(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "song_catalog", declared=True)


def _events_sql(where: str = "") -> str:
    cols = ", ".join(EVENT_COLUMNS)
    return f"SELECT DISTINCT {cols} FROM play_log {where}"


EVENTS_CTE = f"ev AS ({_events_sql()}), p AS (SELECT * FROM ev WHERE page = 'NextSong')"


# --------------------------------------------------------------------------- dimensions

def dim_songs(catalog: DataFrame) -> DataFrame:
    """Distinct song records (id, title, artist id, year, duration)."""
    return catalog.select("song_id", "title", "artist_id", "year", "duration").distinct()


DIM_SONGS_SQL = "SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog"


def dim_artists(catalog: DataFrame) -> DataFrame:
    """Distinct artist records; an artist listed with two locations gives two rows."""
    return catalog.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    ).distinct()


DIM_ARTISTS_SQL = """SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude FROM song_catalog"""


def dim_users(play_rows: DataFrame) -> DataFrame:
    """One row per numeric user id, with names, gender and level from the
    user's latest play (by ``ts``, then ``itemInSession``)."""
    keyed = play_rows.withColumn("user_id", as_int("userId")).where(F.col("user_id").isNotNull())
    latest = keyed.groupBy("user_id").agg(
        F.max_by(F.struct("firstName", "lastName", "gender", "level"), F.struct("ts", "itemInSession")).alias("u")
    )
    return latest.select(
        "user_id",
        F.col("u.firstName").alias("first_name"),
        F.col("u.lastName").alias("last_name"),
        F.col("u.gender").alias("gender"),
        F.col("u.level").alias("level"),
    )


DIM_USERS_SQL = f"""WITH {EVENTS_CTE},
u AS (SELECT TRY_CAST(userId AS INTEGER) AS user_id, * FROM p WHERE TRY_CAST(userId AS INTEGER) IS NOT NULL)
SELECT user_id, arg_max(firstName, (ts, itemInSession)) AS first_name, arg_max(lastName, (ts, itemInSession)) AS last_name,
       arg_max(gender, (ts, itemInSession)) AS gender, arg_max(level, (ts, itemInSession)) AS level FROM u GROUP BY user_id"""


def dim_time(play_rows: DataFrame) -> DataFrame:
    """One row per distinct play start time (UTC, whole seconds) with its
    calendar parts; weekday 1 is Sunday."""
    starts = play_rows.select(from_epoch_ms("ts").alias("start_time")).distinct()
    return starts.select("start_time", *[c.alias(n) for n, c in date_parts("start_time").items()])


DIM_TIME_SQL = f"""WITH {EVENTS_CTE},
s AS (SELECT DISTINCT CAST(epoch_ms(ts - (((ts % 1000) + 1000) % 1000)) AS TIMESTAMP) AS start_time FROM p)
SELECT start_time, CAST(hour(start_time) AS INT) AS hour, CAST(day(start_time) AS INT) AS day,
       CAST(weekofyear(start_time) AS INT) AS week, CAST(month(start_time) AS INT) AS month,
       CAST(year(start_time) AS INT) AS year, CAST(dayofweek(start_time) + 1 AS INT) AS weekday FROM s"""


def play_rows_with_keys(play_rows: DataFrame) -> DataFrame:
    """Plays with the fact's derived columns: start time, numeric user id."""
    return play_rows.withColumns({"start_time": from_epoch_ms("ts"), "user_id": as_int("userId")})


def match_catalog(play_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach (song_id, artist_id) of every distinct catalog pair whose
    title, artist name and duration equal the play's song, artist and length
    exactly; a play without a match keeps one row with NULL ids.

    The catalog side is first reduced to distinct (title, artist, duration,
    ids) tuples.  Its size grows with the catalog, so the join strategy is
    left to Spark's size check and adaptive execution; a hot song on the
    play side is split by adaptive skew handling.
    """
    pairs = catalog.select(
        F.col("title").alias("__title"), F.col("artist_name").alias("__artist"),
        F.col("duration").alias("__duration"), "song_id", "artist_id",
    ).distinct()
    cond = ((F.col("song") == F.col("__title")) & (F.col("artist") == F.col("__artist"))
            & (F.col("length") == F.col("__duration")))
    return play_rows.join(pairs, cond, "left").drop("__title", "__artist", "__duration")


FACT_COLUMNS = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"]


def songplays(play_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """The play fact without an id: one row per play and matching pair."""
    matched = match_catalog(play_rows_with_keys(play_rows), catalog)
    return matched.select(
        "start_time", "user_id", "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"),
    )


SONGPLAYS_CTE = f"""{EVENTS_CTE},
pairs AS (SELECT DISTINCT title, artist_name, duration, song_id, artist_id FROM song_catalog),
f AS (SELECT CAST(epoch_ms(ts - (((ts % 1000) + 1000) % 1000)) AS TIMESTAMP) AS start_time,
             TRY_CAST(userId AS INTEGER) AS user_id, level, pairs.song_id, pairs.artist_id,
             sessionId AS session_id, location, userAgent AS user_agent, ts
      FROM p LEFT JOIN pairs ON p.song = pairs.title AND p.artist = pairs.artist_name
                             AND p.length = pairs.duration)"""


# --------------------------------------------------------------------------- reports

def plays_per_day(play_rows: DataFrame) -> DataFrame:
    """Plays per UTC calendar day of ``ts`` (not of the delivery day)."""
    return play_rows.groupBy(utc_date_of_ms("ts").alias("play_date")).agg(F.count(F.lit(1)).alias("plays"))


PLAYS_PER_DAY_SQL = f"""WITH {EVENTS_CTE}
SELECT CAST(epoch_ms(ts) AS DATE) AS play_date, count(*) AS plays FROM p GROUP BY 1"""


def level_share(play_rows: DataFrame) -> DataFrame:
    """Plays and share of all plays per subscription level."""
    return aggregates.share_of_total(play_rows, ["level"], count_name="plays", share_name="share")


LEVEL_SHARE_SQL = f"""WITH {EVENTS_CTE}
SELECT level, count(*) AS plays, count(*) / (SELECT count(*) FROM p) AS share FROM p GROUP BY level"""


def page_share(event_rows: DataFrame) -> DataFrame:
    """Events and share of all events per page."""
    return aggregates.share_of_total(event_rows, ["page"], count_name="events", share_name="share")


PAGE_SHARE_SQL = f"""WITH {EVENTS_CTE}
SELECT page, count(*) AS events, count(*) / (SELECT count(*) FROM ev) AS share FROM ev GROUP BY page"""


def plays_by_weekday(play_rows: DataFrame) -> DataFrame:
    """Plays per weekday (1 Sunday .. 7 Saturday), from the fact joined to
    the time dimension.

    The fact is first reduced to a count per start second (a partial
    aggregate), so the join to the time dimension moves one row per second
    rather than one per play; both sides are partitioned on start_time.
    """
    per_second = (play_rows.select(from_epoch_ms("ts").alias("start_time"))
                  .groupBy("start_time").agg(F.count(F.lit(1)).alias("n")))
    time = dim_time(play_rows).select("start_time", "weekday")
    return per_second.join(time, "start_time").groupBy("weekday").agg(F.sum("n").alias("plays"))


PLAYS_BY_WEEKDAY_SQL = f"""WITH {EVENTS_CTE}
SELECT CAST(dayofweek(epoch_ms(ts)) + 1 AS INT) AS weekday, count(*) AS plays FROM p GROUP BY 1"""


def plays_by_hour(play_rows: DataFrame) -> DataFrame:
    """Plays per UTC hour of the day."""
    return play_rows.groupBy(F.hour(from_epoch_ms("ts")).alias("hour")).agg(F.count(F.lit(1)).alias("plays"))


PLAYS_BY_HOUR_SQL = f"""WITH {EVENTS_CTE}
SELECT CAST(hour(epoch_ms(ts)) AS INT) AS hour, count(*) AS plays FROM p GROUP BY 1"""


def pages_not_visited(play_log: DataFrame, user: str = "") -> DataFrame:
    """Pages (of all non-NULL pages in the log) that ``user`` never saw."""
    pages = play_log.where(F.col("page").isNotNull()).select("page").distinct()
    seen = play_log.where(F.col("userId") == user).select("page").distinct()
    return pages.join(seen, "page", "left_anti")


PAGES_NOT_VISITED_SQL = """SELECT DISTINCT page FROM play_log WHERE page IS NOT NULL
EXCEPT SELECT page FROM play_log WHERE userId = ''"""


def pages_only_anonymous(play_log: DataFrame) -> DataFrame:
    """Pages logged-out visitors reach but no logged-in user does.

    Both sides are reduced to their few pages before they are compared, so no
    task holds more than a row per page."""
    anon = play_log.where(F.col("userId") == "").select("page").distinct()
    known = play_log.where(logged_in(play_log)).select("page").distinct()
    return anon.subtract(known)


PAGES_ONLY_ANONYMOUS_SQL = """SELECT page FROM play_log WHERE userId = ''
EXCEPT SELECT page FROM play_log WHERE userId IS NOT NULL AND userId <> ''"""


def users_by_gender(play_log: DataFrame) -> DataFrame:
    """Distinct logged-in users per gender (NULL is its own group)."""
    return (play_log.where(logged_in(play_log)).groupBy("gender")
            .agg(F.count_distinct("userId").alias("users")))


USERS_BY_GENDER_SQL = """SELECT gender, count(DISTINCT userId) AS users FROM play_log
WHERE userId IS NOT NULL AND userId <> '' GROUP BY gender"""


def artist_plays(play_rows: DataFrame) -> DataFrame:
    return play_rows.where(F.col("artist").isNotNull()).groupBy("artist").agg(F.count(F.lit(1)).alias("plays"))


def top_artists(play_rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played artists; ties by artist text (binary order)."""
    ranked = ordering.top_k(artist_plays(play_rows), [F.col("plays").desc(), F.col("artist").asc_nulls_last()], k)
    return ranked.select("rank", "artist", "plays")


TOP_ARTISTS_SQL = f"""WITH {EVENTS_CTE},
c AS (SELECT artist, count(*) AS plays FROM p WHERE artist IS NOT NULL GROUP BY artist)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist) AS INT) AS rank, artist, plays
FROM c ORDER BY plays DESC, artist LIMIT 10"""


def top_artists_with_ties(play_rows: DataFrame) -> DataFrame:
    """Every artist whose play count equals the maximum."""
    return ordering.top_with_ties(artist_plays(play_rows), "plays").select("artist", "plays")


TOP_ARTISTS_WITH_TIES_SQL = f"""WITH {EVENTS_CTE},
c AS (SELECT artist, count(*) AS plays FROM p WHERE artist IS NOT NULL GROUP BY artist)
SELECT artist, plays FROM c WHERE plays = (SELECT max(plays) FROM c)"""


def avg_group_size(play_rows: DataFrame, min_plays: int = 1) -> DataFrame:
    """Average plays per artist among artists with more than ``min_plays``."""
    return aggregates.avg_group_size(play_rows.where(F.col("artist").isNotNull()), ["artist"], min_plays)


AVG_GROUP_SIZE_SQL = f"""WITH {EVENTS_CTE},
c AS (SELECT artist, count(*) AS n FROM p WHERE artist IS NOT NULL GROUP BY artist HAVING count(*) > 1)
SELECT count(*) AS groups, avg(n) AS avg_size FROM c"""


def songs_per_session(play_rows: DataFrame) -> DataFrame:
    """Mean plays per (user, session) among sessions with a play."""
    sizes = aggregates.avg_group_size(play_rows, ["userId", "sessionId"])
    return sizes.select(F.col("avg_size").alias("avg_plays"), F.col("groups").alias("sessions"))


SONGS_PER_SESSION_SQL = f"""WITH {EVENTS_CTE},
c AS (SELECT userId, sessionId, count(*) AS n FROM p GROUP BY userId, sessionId)
SELECT avg(n) AS avg_plays, count(*) AS sessions FROM c"""


def songs_between_home(event_rows: DataFrame) -> DataFrame:
    """Mean plays between visits to the Home page.

    Each event's period is the number of the user's Home events at or after
    it; plays are counted per (user, period) and the non-empty groups
    averaged.
    """
    rows = event_rows.where(logged_in(event_rows) & F.col("page").isin("NextSong", "Home"))
    phased = windows.phase_range(rows.select("userId", "page", "ts"), ["userId"], F.col("page") == "Home", "ts",
                                 out="period")
    counts = (phased.where(F.col("page") == "NextSong").groupBy("userId", "period")
              .agg(F.count(F.lit(1)).alias("n")))
    return counts.agg(F.avg("n").alias("avg_plays"), F.count(F.lit(1)).alias("periods"))


SONGS_BETWEEN_HOME_SQL = f"""WITH {EVENTS_CTE},
r AS (SELECT userId, page, ts FROM ev WHERE userId IS NOT NULL AND userId <> '' AND page IN ('NextSong', 'Home')),
ph AS (SELECT userId, page, sum(CASE WHEN page = 'Home' THEN 1 ELSE 0 END)
           OVER (PARTITION BY userId ORDER BY ts DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period
       FROM r),
c AS (SELECT userId, period, count(*) AS n FROM ph WHERE page = 'NextSong' GROUP BY userId, period)
SELECT avg(n) AS avg_plays, count(*) AS periods FROM c"""


def _timeline_columns(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"), "ts", "page", F.col("phase").cast("bigint").alias("phase"),
    )


def downgrade_timeline(event_rows: DataFrame, user: str | None = None) -> DataFrame:
    """Each logged-in user's events with their downgrade phase: the number
    of the user's ``Submit Downgrade`` events at or after the event's time
    (equal times share a phase).  Phase 0 follows the last downgrade."""
    rows = event_rows.where(logged_in(event_rows) if user is None else F.col("userId") == user)
    rows = rows.select("userId", "sessionId", "itemInSession", "ts", "page")
    phased = windows.phase_range(rows, ["userId"], F.col("page") == "Submit Downgrade", "ts")
    return _timeline_columns(phased)


DOWNGRADE_TIMELINE_SQL = f"""WITH {EVENTS_CTE}
SELECT userId AS user_id, sessionId AS session_id, itemInSession AS item_in_session, ts, page,
       CAST(sum(CASE WHEN page = 'Submit Downgrade' THEN 1 ELSE 0 END)
           OVER (PARTITION BY userId ORDER BY ts DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS phase
FROM ev WHERE userId IS NOT NULL AND userId <> ''"""


def downgrade_phase_rows(event_rows: DataFrame) -> DataFrame:
    """Downgrade phase counted row by row, newest first (by ts, session,
    item), so events at the same time can get different phases."""
    rows = event_rows.where(logged_in(event_rows)).select("userId", "sessionId", "itemInSession", "ts", "page")
    phased = windows.phase_rows(rows, ["userId"], F.col("page") == "Submit Downgrade", "ts",
                                tiebreak=["sessionId", "itemInSession"])
    return _timeline_columns(phased)


DOWNGRADE_PHASE_ROWS_SQL = f"""WITH {EVENTS_CTE}
SELECT userId AS user_id, sessionId AS session_id, itemInSession AS item_in_session, ts, page,
       CAST(sum(CASE WHEN page = 'Submit Downgrade' THEN 1 ELSE 0 END)
           OVER (PARTITION BY userId ORDER BY ts DESC, sessionId DESC, itemInSession DESC
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS phase
FROM ev WHERE userId IS NOT NULL AND userId <> ''"""


def latest_level_per_user(play_rows: DataFrame) -> DataFrame:
    """Every logged-in play with the level of its user's latest play."""
    rows = play_rows.where(logged_in(play_rows)).select("userId", "sessionId", "itemInSession", "ts", "level")
    labelled = windows.latest_value(rows, ["userId"], "level", ["ts", "itemInSession"], "latest_level")
    return labelled.select(
        F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"), "ts", "level", "latest_level",
    )


LATEST_LEVEL_PER_USER_SQL = f"""WITH {EVENTS_CTE},
q AS (SELECT * FROM p WHERE userId IS NOT NULL AND userId <> ''),
l AS (SELECT userId, arg_max(level, (ts, itemInSession)) AS latest_level FROM q GROUP BY userId)
SELECT q.userId AS user_id, sessionId AS session_id, itemInSession AS item_in_session, ts, level, latest_level
FROM q JOIN l USING (userId)"""


def play_id_hash(play_rows: DataFrame) -> DataFrame:
    """A repeatable text key per play: MD5 of the session id followed by the
    start second as ``yyyy-MM-dd HH:mm:ss``."""
    start = F.date_format(from_epoch_ms("ts"), "yyyy-MM-dd HH:mm:ss")
    return play_rows.select(F.col("sessionId").alias("session_id"), "ts",
                            hash_key(F.col("sessionId"), start).alias("songplay_id"))


PLAY_ID_HASH_SQL = f"""WITH {EVENTS_CTE}
SELECT sessionId AS session_id, ts,
       md5(CAST(sessionId AS VARCHAR) || strftime(epoch_ms(ts), '%Y-%m-%d %H:%M:%S')) AS songplay_id FROM p"""


def distinct_listeners_approx(play_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct listening users per UTC day (HyperLogLog++,
    relative standard deviation ``rsd``); state per day is a fixed-size
    sketch, so a day of any size costs the same memory."""
    return (play_rows.where(logged_in(play_rows)).groupBy(utc_date_of_ms("ts").alias("play_date"))
            .agg(F.approx_count_distinct("userId", rsd).cast("double").alias("listeners")))


def play_length_quantiles(play_rows: DataFrame, probabilities=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of played length; the rank error is at most
    n / ``accuracy``."""
    probs = [float(p) for p in probabilities]
    q = play_rows.agg(F.percentile_approx("length", probs, accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q").alias("value"))
    return q.select(F.inline(pairs)).select(F.col("p").cast("double"), F.col("value").cast("double"))


def title_search_ci(catalog: DataFrame, needle: str = "night") -> DataFrame:
    """Catalog rows whose title contains ``needle``, ignoring case."""
    return (catalog.where(F.lower(F.col("title")).contains(needle.lower()))
            .select("song_id", "title", "artist_name"))


TITLE_SEARCH_CI_SQL = """SELECT song_id, title, artist_name FROM song_catalog
WHERE strpos(lower(title), 'night') > 0"""


# --------------------------------------------------------------------------- user loads

def user_rows(play_log: DataFrame) -> DataFrame:
    """NextSong rows with a numeric user id as user-dimension rows, with the
    columns that order their arrival."""
    rows = play_log.where(F.col("page") == "NextSong").withColumn("user_id", as_int("userId"))
    return rows.where(F.col("user_id").isNotNull()).select(
        "user_id", F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
        "gender", "level", "file_date", "ts", "itemInSession",
    )


USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]


def user_insert_ignore(play_log: DataFrame, cut: str = "2024-04-30") -> DataFrame:
    """Users loaded with insert-or-ignore: files up to ``cut`` are stored
    (first row per user), later files add only users not yet stored."""
    rows = user_rows(play_log)
    order = ["file_date", "ts", "itemInSession"]
    target = first_per_key(rows.where(F.col("file_date") <= F.lit(cut).cast("date")), ["user_id"], order)
    batch = first_per_key(rows.where(F.col("file_date") > F.lit(cut).cast("date")), ["user_id"], order)
    fresh = batch.join(target.select("user_id"), "user_id", "left_anti")
    return target.select(*USER_COLUMNS).unionByName(fresh.select(*USER_COLUMNS))


USER_INSERT_IGNORE_SQL = """WITH r AS (
  SELECT TRY_CAST(userId AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name, gender, level,
         file_date, ts, itemInSession FROM play_log WHERE page = 'NextSong' AND TRY_CAST(userId AS INTEGER) IS NOT NULL),
t AS (SELECT user_id, arg_min((first_name, last_name, gender, level), (file_date, ts, itemInSession)) AS v
      FROM r WHERE file_date <= DATE '2024-04-30' GROUP BY user_id),
b AS (SELECT user_id, arg_min((first_name, last_name, gender, level), (file_date, ts, itemInSession)) AS v
      FROM r WHERE file_date > DATE '2024-04-30' GROUP BY user_id),
u AS (SELECT * FROM t UNION ALL SELECT * FROM b WHERE user_id NOT IN (SELECT user_id FROM t))
SELECT user_id, v[1] AS first_name, v[2] AS last_name, v[3] AS gender, v[4] AS level FROM u"""


def user_delta_insert(play_log: DataFrame, cut: str = "2024-04-30") -> DataFrame:
    """Delta load of users: distinct stored rows plus distinct new rows whose
    user id is not stored."""
    rows = user_rows(play_log)
    target = rows.where(F.col("file_date") <= F.lit(cut).cast("date")).select(*USER_COLUMNS).distinct()
    batch = rows.where(F.col("file_date") > F.lit(cut).cast("date")).select(*USER_COLUMNS)
    return insert_missing(target, batch, ["user_id"])


USER_DELTA_INSERT_SQL = """WITH r AS (
  SELECT DISTINCT TRY_CAST(userId AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name, gender,
         level, file_date FROM play_log WHERE page = 'NextSong' AND TRY_CAST(userId AS INTEGER) IS NOT NULL),
t AS (SELECT DISTINCT user_id, first_name, last_name, gender, level FROM r WHERE file_date <= DATE '2024-04-30'),
b AS (SELECT DISTINCT user_id, first_name, last_name, gender, level FROM r WHERE file_date > DATE '2024-04-30')
SELECT * FROM t UNION ALL SELECT * FROM b WHERE user_id NOT IN (SELECT user_id FROM t)"""


# --------------------------------------------------------------------------- job entry points

def run_dim_songs(spark: SparkSession, source: str) -> DataFrame:
    return dim_songs(load_catalog(spark, source))


def run_dim_artists(spark: SparkSession, source: str) -> DataFrame:
    return dim_artists(load_catalog(spark, source))


def run_dim_users(spark: SparkSession, source: str) -> DataFrame:
    return dim_users(plays(load_log(spark, source)))


def run_dim_time(spark: SparkSession, source: str) -> DataFrame:
    return dim_time(plays(load_log(spark, source)))


def run_plays_per_day(spark: SparkSession, source: str) -> DataFrame:
    return plays_per_day(plays(load_log(spark, source)))


def run_level_share(spark: SparkSession, source: str) -> DataFrame:
    return level_share(plays(load_log(spark, source)))


def run_page_share(spark: SparkSession, source: str) -> DataFrame:
    return page_share(events(load_log(spark, source)))


def run_plays_by_weekday(spark: SparkSession, source: str) -> DataFrame:
    return plays_by_weekday(plays(load_log(spark, source)))


def run_plays_by_hour(spark: SparkSession, source: str) -> DataFrame:
    return plays_by_hour(plays(load_log(spark, source)))


def run_pages_not_visited(spark: SparkSession, source: str) -> DataFrame:
    return pages_not_visited(load_log(spark, source))


def run_pages_only_anonymous(spark: SparkSession, source: str) -> DataFrame:
    return pages_only_anonymous(load_log(spark, source))


def run_users_by_gender(spark: SparkSession, source: str) -> DataFrame:
    return users_by_gender(load_log(spark, source))


def run_top_artists(spark: SparkSession, source: str) -> DataFrame:
    return top_artists(plays(load_log(spark, source)))


def run_top_artists_with_ties(spark: SparkSession, source: str) -> DataFrame:
    return top_artists_with_ties(plays(load_log(spark, source)))


def run_avg_group_size(spark: SparkSession, source: str) -> DataFrame:
    return avg_group_size(plays(load_log(spark, source)))


def run_songs_per_session(spark: SparkSession, source: str) -> DataFrame:
    return songs_per_session(plays(load_log(spark, source)))


def run_songs_between_home(spark: SparkSession, source: str) -> DataFrame:
    return songs_between_home(events(load_log(spark, source)))


def run_downgrade_timeline(spark: SparkSession, source: str) -> DataFrame:
    return downgrade_timeline(events(load_log(spark, source)))


def run_downgrade_phase_rows(spark: SparkSession, source: str) -> DataFrame:
    return downgrade_phase_rows(events(load_log(spark, source)))


def run_latest_level_per_user(spark: SparkSession, source: str) -> DataFrame:
    return latest_level_per_user(plays(load_log(spark, source)))


def run_play_id_hash(spark: SparkSession, source: str) -> DataFrame:
    return play_id_hash(plays(load_log(spark, source)))


def run_distinct_listeners_approx(spark: SparkSession, source: str) -> DataFrame:
    return distinct_listeners_approx(plays(load_log(spark, source)))


def run_play_length_quantiles(spark: SparkSession, source: str) -> DataFrame:
    return play_length_quantiles(plays(load_log(spark, source)))


def run_title_search_ci(spark: SparkSession, source: str) -> DataFrame:
    return title_search_ci(load_catalog(spark, source))


def run_user_insert_ignore(spark: SparkSession, source: str) -> DataFrame:
    return user_insert_ignore(load_log(spark, source))


def run_user_delta_insert(spark: SparkSession, source: str) -> DataFrame:
    return user_delta_insert(load_log(spark, source))
