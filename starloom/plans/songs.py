"""Songs behind plays: one catalog match per play, repair of near misses, and
songs that are played together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.scalars import as_int
from starloom.functions.time import from_epoch_ms
from starloom.operators.joins import as_of_join
from starloom.operators.merges import surrogate_key
from starloom.plans import plays as P
from starloom.session import ensure_checkpoint_dir


def catalog_keys(catalog: DataFrame) -> DataFrame:
    """One row per (title, artist name, duration) with the ids of the record
    that has the smallest song id, then the smallest artist id."""
    return catalog.groupBy(F.col("title").alias("__title"), F.col("artist_name").alias("__artist"),
                           F.col("duration").alias("__duration")) \
        .agg(F.min(F.struct("song_id", "artist_id")).alias("__ids"))


def single_match_fact(play_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """The play fact with at most one catalog match per play, so its rows are
    as many as the plays.  ``songplay_id`` is unique within one result."""
    match = ((F.col("song") == F.col("__title")) & (F.col("artist") == F.col("__artist"))
             & (F.col("length") == F.col("__duration")))
    return play_rows.join(catalog_keys(catalog), match, "left").select(
        F.monotonically_increasing_id().alias("songplay_id"), from_epoch_ms("ts", "ms").alias("start_time"),
        as_int("userId").alias("user_id"), "level", F.col("__ids.song_id").alias("song_id"),
        F.col("__ids.artist_id").alias("artist_id"), F.col("sessionId").alias("session_id"), "location",
        F.col("userAgent").alias("user_agent"))


#: All columns but the id, whose values are open.
SINGLE_MATCH_SQL = f"""WITH {P.EVENTS_CTE},
k AS (SELECT title, artist_name, duration, min((song_id, artist_id)) AS ids FROM song_catalog GROUP BY ALL)
SELECT CAST(epoch_ms(ts) AS TIMESTAMP) AS start_time, TRY_CAST(userId AS INTEGER) AS user_id, level,
       ids[1] AS song_id, ids[2] AS artist_id, sessionId AS session_id, location, userAgent AS user_agent
FROM p LEFT JOIN k ON song = title AND artist = artist_name AND length = duration"""


def _folded(c: str) -> Column:
    # The lower case of a sigma depends on its place in the word unless it is replaced first.
    return F.lower(F.replace(F.trim(c), F.lit("Σ"), F.lit("σ")))


def repair_catalog_match(play_rows: DataFrame, catalog: DataFrame, max_gap: float = 1.0) -> DataFrame:
    """Each distinct (song, artist, length) of the plays with its catalog song.

    An exact match wins; otherwise title and artist may differ in letter case
    and outer spaces, and the duration by less than ``max_gap`` seconds.
    Durations are dealt into bands of that width, so a song with very many
    recordings meets only those near its length.
    """
    if max_gap <= 0:
        raise ValueError("max_gap must be above 0")
    songs = play_rows.groupBy("song", "artist", "length").agg(F.count(F.lit(1)).alias("plays")).select(
        "*", _folded("song").alias("__s"), _folded("artist").alias("__a"), F.floor(F.col("length") / max_gap).alias("__b"))
    band = F.floor(F.col("__duration") / max_gap)
    records = catalog_keys(catalog).select("*", _folded("__title").alias("__t"), _folded("__artist").alias("__n"),
                                           F.explode(F.array(band - 1, band, band + 1)).alias("__band"))
    near = ((F.col("__s") == F.col("__t")) & (F.col("__a") == F.col("__n")) & (F.col("__b") == F.col("__band"))
            & (F.abs(F.col("__duration") - F.col("length")) < max_gap))
    other = ~((F.col("song") == F.col("__title")) & (F.col("artist") == F.col("__artist"))
              & (F.col("length") == F.col("__duration")))
    choice = F.when(F.col("__title").isNotNull(), F.struct(
        other.alias("other"), F.abs(F.col("__duration") - F.col("length")).alias("gap"), "__ids"))
    best = songs.join(records, near, "left").groupBy("song", "artist", "length").agg(
        F.max("plays").alias("plays"), F.min(choice).alias("best"))
    return best.select("song", "artist", "length", "plays",
                       F.when(F.col("best").isNull(), "none").when(F.col("best.other"), "tolerant").otherwise("exact").alias("match"),
                       F.col("best.__ids.song_id").alias("song_id"), F.col("best.__ids.artist_id").alias("artist_id"))


REPAIR_CATALOG_MATCH_SQL = f"""WITH {P.EVENTS_CTE},
s AS (SELECT song, artist, length, count(*) AS plays FROM p GROUP BY ALL),
c AS (SELECT s.*, song_id, artist_id, abs(duration - length) AS gap,
             title = song AND artist_name = artist AND duration = length AS exact
      FROM s JOIN song_catalog ON lower(trim(title)) = lower(trim(song)) AND lower(trim(artist_name)) = lower(trim(artist))
                              AND abs(duration - length) < 1),
b AS (SELECT song, artist, length, song_id, artist_id, exact FROM c
      QUALIFY row_number() OVER (PARTITION BY song, artist, length ORDER BY exact DESC, gap, song_id, artist_id) = 1)
SELECT s.song, s.artist, s.length, plays, CASE WHEN exact IS NULL THEN 'none' WHEN exact THEN 'exact' ELSE 'tolerant' END AS match,
       song_id, artist_id
FROM s LEFT JOIN b ON b.song = s.song AND b.artist = s.artist AND b.length = s.length"""


def count_together(numbered: DataFrame, k: int, min_sessions: int = 2) -> DataFrame:
    """For every song ``a``, the ``k`` songs ``b`` most often played in the same
    sessions, from distinct rows (sessionId, id); ties go to the smaller id."""
    one, two = numbered.withColumnRenamed("id", "a"), numbered.withColumnRenamed("id", "b")
    pairs = one.join(two, "sessionId").where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("sessions")) \
        .where(F.col("sessions") >= min_sessions)
    both = pairs.select(F.explode(F.array(F.struct("a", "b", "sessions"), F.struct(
        F.col("b").alias("a"), F.col("a").alias("b"), "sessions"))).alias("p")).select("p.*")
    return both.withColumn("rank", F.row_number().over(Window.partitionBy("a").orderBy(F.desc("sessions"), "b"))) \
        .where(F.col("rank") <= k)


def songs_played_together(log: DataFrame, k: int = 10, min_sessions: int = 2) -> DataFrame:
    """For every song, the ``k`` songs most often played in the same sessions.

    Songs heard in fewer than ``min_sessions`` sessions can have no partner
    and go first.  The others are numbered in the order of their names, so
    pairs are counted, and ties ordered, by two numbers.  The number of pairs
    grows with the square of a session's songs; they are counted before
    the shuffle.
    """
    ensure_checkpoint_dir(log.sparkSession)
    heard = log.where((F.col("page") == "NextSong") & F.col("song").isNotNull() & F.col("artist").isNotNull()) \
        .select("sessionId", "song", "artist").distinct()
    often = heard.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_sessions)
    names = surrogate_key(often.select("song", "artist"), "id", order_by=["song", "artist"])
    numbered = heard.join(names, ["song", "artist"]).select("sessionId", "id").checkpoint()
    best = count_together(numbered, k, min_sessions)
    others = names.select(F.col("id").alias("b"), F.col("song").alias("other_song"), F.col("artist").alias("other_artist"))
    return best.join(names.withColumnRenamed("id", "a"), "a").join(others, "b") \
        .select("song", "artist", "rank", "other_song", "other_artist", "sessions")


SONGS_PLAYED_TOGETHER_SQL = """WITH h AS (SELECT DISTINCT sessionId, song, artist FROM play_log
  WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL),
c AS (SELECT x.song, x.artist, y.song AS other_song, y.artist AS other_artist, count(*) AS sessions
      FROM h x JOIN h y ON x.sessionId = y.sessionId AND (x.song <> y.song OR x.artist <> y.artist)
      GROUP BY ALL HAVING count(*) >= 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY song, artist ORDER BY sessions DESC, other_song, other_artist) AS INT) AS rank FROM c)
SELECT song, artist, rank, other_song, other_artist, sessions FROM r WHERE rank <= 10"""


def run_play_fact_single_match(spark: SparkSession, source: str) -> DataFrame:
    return single_match_fact(P.plays(P.load_log(spark, source)), P.load_catalog(spark, source))


def run_catalog_match_repair(spark: SparkSession, source: str) -> DataFrame:
    return repair_catalog_match(P.plays(P.load_log(spark, source)), P.load_catalog(spark, source))


def run_songs_played_together(spark: SparkSession, source: str) -> DataFrame:
    return songs_played_together(P.load_log(spark, source))


FEEDBACK = {"Thumbs Up": "thumbs_up", "Thumbs Down": "thumbs_down", "Add to Playlist": "playlist_adds"}


def song_feedback(log: DataFrame) -> DataFrame:
    """Per song its plays and the thumbs and playlist adds that it got.

    Feedback names no song: it belongs to the play that came last before it in
    its session.  Feedback without one is counted in a row without a song.
    """
    events = P.events(log.where(F.col("page").isin("NextSong", *FEEDBACK)))
    plays = events.where("page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL").select("sessionId", "ts", "itemInSession", "song", "artist")
    given = events.where(F.col("page").isin(*FEEDBACK)).select("sessionId", "ts", "itemInSession", "page")
    credited = as_of_join(given, plays, ["sessionId"], ["ts", "itemInSession"], ["song", "artist"], same_time=False)
    return plays.withColumn("page", F.lit("NextSong")).unionByName(credited).groupBy("song", "artist").agg(*[
        F.count_if(F.col("page") == page).alias(name) for page, name in {"NextSong": "plays", **FEEDBACK}.items()])


SONG_FEEDBACK_SQL = f"""WITH {P.EVENTS_CTE}, s AS (SELECT * FROM p WHERE song IS NOT NULL AND artist IS NOT NULL),
f AS (SELECT row_number() OVER () AS n, sessionId, ts, itemInSession, page FROM ev WHERE page IN ('Thumbs Up', 'Thumbs Down', 'Add to Playlist')),
c AS (SELECT f.n, any_value(f.page) AS page, arg_max({{'s': s.song, 'a': s.artist}}, (s.ts, s.itemInSession, s.song, s.artist)) AS h
      FROM f LEFT JOIN s ON s.sessionId = f.sessionId AND (s.ts, s.itemInSession) < (f.ts, f.itemInSession) GROUP BY f.n),
r AS (SELECT song, artist, page FROM s UNION ALL SELECT h.s, h.a, page FROM c)
SELECT song, artist, count(*) FILTER (WHERE page = 'NextSong') AS plays, count(*) FILTER (WHERE page = 'Thumbs Up') AS thumbs_up,
       count(*) FILTER (WHERE page = 'Thumbs Down') AS thumbs_down, count(*) FILTER (WHERE page = 'Add to Playlist') AS playlist_adds
FROM r GROUP BY ALL"""


def run_song_feedback(spark: SparkSession, source: str) -> DataFrame:
    return song_feedback(P.load_log(spark, source))
