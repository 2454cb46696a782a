"""Subscription levels as a history of dated periods.

The daily files load step by step in any order.  Each step stores its plays in
short form and forms the periods of the users it names anew from all their
stored plays, so a late play corrects the periods it belongs to, and a file
that loads twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.scalars import as_int
from starloom.functions.time import from_epoch_ms
from starloom.plans import plays as P
from starloom.session import new_run_dir
from starloom.sources.store import StepStore

PLAY_SCHEMA = T.StructType([T.StructField("user_id", T.IntegerType()), T.StructField("ts", T.LongType()),
                            T.StructField("item", T.IntegerType()), T.StructField("level", T.StringType()),
                            T.StructField("event", T.StringType())])
PERIOD_SCHEMA = T.StructType([T.StructField("user_id", T.IntegerType()), T.StructField("level", T.StringType()),
                              T.StructField("valid_from", T.TimestampNTZType()), T.StructField("valid_to", T.TimestampNTZType()),
                              T.StructField("plays", T.LongType())])
DAY_MS = 86_400_000


def short_plays(log: DataFrame) -> DataFrame:
    """Plays of numbered users; ``event`` tells distinct events apart."""
    event = F.md5(F.to_json(F.struct(*P.EVENT_COLUMNS), {"ignoreNullFields": "false"}))
    return log.where(F.col("page") == "NextSong").select(
        as_int("userId").alias("user_id"), "ts", F.col("itemInSession").alias("item"), "level", event.alias("event")) \
        .where("user_id IS NOT NULL").distinct()


def _runs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Neighbours in time order with one level, joined within ``keys``."""
    order = Window.partitionBy(*keys).orderBy("ts")
    changed: Column = ~F.lag("level").over(order).eqNullSafe(F.col("level"))
    return rows.withColumn("changed", changed.cast("int")).withColumn("run", F.sum("changed").over(order)) \
        .groupBy(*keys, "run").agg(F.first("level").alias("level"), F.min("ts").alias("ts"), F.sum("plays").alias("plays")) \
        .drop("run")


def level_periods(short: DataFrame) -> DataFrame:
    """One row per longest run of equal level of a user.  Runs are formed per
    day first, so no task orders all plays of a very active user."""
    moments = short.distinct().groupBy("user_id", "ts").agg(
        F.max_by("level", F.struct("item", "level")).alias("level"), F.count(F.lit(1)).alias("plays"))
    days = _runs(moments.withColumn("day", F.floor(F.col("ts") / DAY_MS)), ["user_id", "day"])
    until = F.lead("ts").over(Window.partitionBy("user_id").orderBy("ts"))
    return _runs(days.drop("day"), ["user_id"]).select(
        "user_id", "level", from_epoch_ms("ts", "ms").alias("valid_from"), from_epoch_ms(until, "ms").alias("valid_to"), "plays")


def load_level_history(spark: SparkSession, log: DataFrame, target: str, files_per_step: int = 1) -> DataFrame:
    """Load the daily files of ``log`` in date order into the history kept
    under ``target``, and return it."""
    store = StepStore(spark, target)
    done = store.committed_steps()
    step = (done[-1][0] + 1) if done else 1
    # One row per daily file drives the loop.
    files = [r.file_date for r in log.select("file_date").distinct().orderBy("file_date").collect()]
    for at in range(0, len(files), files_per_step):
        chunk = files[at:at + files_per_step]
        attempt = store.new_attempt()
        batch = short_plays(log.where(F.col("file_date").isin(chunk)))
        users = batch.select("user_id").distinct()
        stored = store.read("plays", PLAY_SCHEMA).join(users, "user_id", "left_semi")
        history = store.read("periods", PERIOD_SCHEMA, latest_only=True)
        store.write("periods", step, attempt, history.join(users, "user_id", "left_anti").unionByName(
            level_periods(stored.unionByName(batch))))
        store.write("plays", step, attempt, batch)
        store.commit(step, attempt, chunk)
        step += 1
    return store.read("periods", PERIOD_SCHEMA, latest_only=True)


USER_LEVEL_HISTORY_SQL = f"""WITH {P.EVENTS_CTE},
m AS (SELECT TRY_CAST(userId AS INTEGER) AS user_id, ts, arg_max(level, (itemInSession, level)) AS level, count(*) AS plays
      FROM p WHERE TRY_CAST(userId AS INTEGER) IS NOT NULL GROUP BY 1, 2),
c AS (SELECT *, level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts) AS changed FROM m),
r AS (SELECT *, sum(changed::INT) OVER (PARTITION BY user_id ORDER BY ts) AS run FROM c),
g AS (SELECT user_id, run, any_value(level) AS level, min(ts) AS ts, CAST(sum(plays) AS BIGINT) AS plays FROM r GROUP BY 1, 2)
SELECT user_id, level, CAST(epoch_ms(ts) AS TIMESTAMP) AS valid_from,
       CAST(epoch_ms(lead(ts) OVER (PARTITION BY user_id ORDER BY ts)) AS TIMESTAMP) AS valid_to, plays FROM g"""


def run_user_level_history(spark: SparkSession, source: str) -> DataFrame:
    return load_level_history(spark, P.load_log(spark, source), new_run_dir(spark, "user_levels"), files_per_step=31)
