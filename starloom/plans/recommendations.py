"""Song recommendations from each listener's own plays.

A factor model learns every listener's taste from how often they played each
song.  Comparing every listener with every song would grow with their product,
so the songs to choose from are looked up first: those played in the same
sessions as the listener's own songs, and the most played songs overall for
listeners with few of them.  The model then ranks these.

Listeners and songs are numbered once, and only numbers travel from there on;
names come back to the few songs that are recommended.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.merges import surrogate_key
from starloom.plans import plays as P
from starloom.plans.songs import count_together
from starloom.session import ensure_checkpoint_dir

SONG = ["song", "artist"]


def session_plays(log: DataFrame) -> DataFrame:
    """How often each named song was played per user and session: (userId,
    sessionId, song, artist, plays).  Repeated deliveries count once.

    What else tells two events apart goes into a hash, so that long texts such
    as the user agent aren't shuffled.
    """
    keys = ["userId", "sessionId", *SONG]
    exact = [*keys, "ts", "itemInSession"]
    # The hash skips NULLs, so it is told where they are.
    rest = [part for c in P.EVENT_COLUMNS if c not in exact for part in (F.col(c).isNull(), F.col(c))]
    return log.where(F.col("page") == "NextSong").dropna(subset=SONG).select(*exact, F.xxhash64(*rest).alias("rest")) \
        .repartition(*keys).distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("plays"))


def songs_to_choose_from(heard: DataFrame, together: DataFrame, popular: int) -> DataFrame:
    """Songs that each listener might like and hasn't played: (user, item).

    ``heard`` holds (user, item, plays) and ``together`` each song ``a`` with its partners ``b``.
    """
    near = heard.join(together, F.col("item") == F.col("a")).select("user", F.col("b").alias("item"))
    # One array of at most ``popular`` songs, computed once.
    most_played = heard.groupBy("item").agg(F.sum("plays").alias("plays")).orderBy(F.desc("plays"), "item").limit(popular) \
        .agg(F.collect_list("item").alias("items"))
    common = heard.select("user").distinct().select("user", F.explode(most_played.scalar()).alias("item"))
    return near.unionByName(common).distinct().join(heard, ["user", "item"], "left_anti")


def recommend_songs(log: DataFrame, k: int = 10, partners: int = 20, popular: int = 50, rank: int = 16,
                    iterations: int = 10, seed: int = 7) -> DataFrame:
    """The ``k`` best songs for each listener that they haven't played yet.

    Returns user_id, rank (from 1), song, artist and the model's score; higher
    scores fit better.  Listeners without a play of a named song get no row.
    """
    ensure_checkpoint_dir(log.sparkSession)
    played = session_plays(log).checkpoint()
    listener = P.logged_in(played)
    if played.where(listener).isEmpty():
        return played.select(F.col("userId").alias("user_id"), F.lit(0).alias("rank"), *SONG, F.lit(0.0).alias("score")).limit(0)
    users = surrogate_key(played.where(listener).select("userId").distinct(), "user", order_by=["userId"]) \
        .select("userId", F.col("user").cast("int"))
    # Songs without a listener come last: the model doesn't know them.
    songs = surrogate_key(played.groupBy(*SONG).agg((~F.bool_or(listener)).alias("unknown"), F.count(F.lit(1)).alias("n")),
                          "item", order_by=["unknown", *SONG]).select(*SONG, F.col("item").cast("int"), (F.col("n") > 1).alias("again"))
    numbered = played.join(songs, SONG).select("userId", "sessionId", "item", "again", "plays") \
        .join(users, "userId", "left").drop("userId").checkpoint()
    heard = numbered.where("user IS NOT NULL").groupBy("user", "item").agg(F.sum("plays").alias("plays")).checkpoint()
    model = ALS(userCol="user", itemCol="item", ratingCol="plays", implicitPrefs=True, rank=rank, maxIter=iterations,
                regParam=0.05, alpha=10.0, seed=seed).fit(heard.withColumn("plays", F.col("plays").cast("float")))
    # A song of a single session can't have a partner.
    together = count_together(numbered.where("again").select("sessionId", F.col("item").alias("id")).distinct().checkpoint(), partners)
    taste = model.userFactors.select(F.col("id").alias("user"), F.col("features").alias("taste"))
    style = model.itemFactors.select(F.col("id").alias("item"), F.col("features").alias("style"))
    fit = F.aggregate(F.zip_with("taste", "style", lambda t, s: t.cast("double") * s), F.lit(0.0), lambda total, x: total + x)
    scored = songs_to_choose_from(heard, together, popular).join(style, "item").join(taste, "user") \
        .select("user", "item", fit.alias("score"))
    best = Window.partitionBy("user").orderBy(F.desc("score"), "item")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).join(users, "user").join(songs, "item") \
        .select(F.col("userId").alias("user_id"), "rank", *SONG, "score")


def run_song_recommendations(spark: SparkSession, source: str) -> DataFrame:
    return recommend_songs(P.load_log(spark, source))
