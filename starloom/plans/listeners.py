"""Who listens: exact counts of active listeners and how many come back.

Daily listeners are kept as bitmaps: each listener has a number, and each day
one bit per number.  Bitmaps of several days merge into the exact number of
distinct listeners of a week or a month without reading the log again, and
merging a day's listeners twice changes nothing, so files may arrive late, in
any order or more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starloom.functions.time import from_epoch_ms
from starloom.operators.merges import surrogate_key
from starloom.plans import plays as P
from starloom.session import ensure_checkpoint_dir, new_run_dir

LISTENERS = "user_id string, number long"
DAYS = "play_date date, bucket long, bits binary"


def listening_days(log: DataFrame) -> DataFrame:
    """Distinct (user_id, play_date) of song plays by logged-in users."""
    return log.where((F.col("page") == "NextSong") & P.logged_in(log)) \
        .select(F.col("userId").alias("user_id"), F.to_date(from_epoch_ms("ts")).alias("play_date")).distinct()


def add_listeners(log: DataFrame, target: str) -> None:
    """Take the rows of newly arrived log files into the summaries below
    ``target``: numbers for new listeners, and one bitmap per day and 32,768
    numbers.  Earlier files aren't read.  A load that was stopped can be run
    again.  Only one load may run at a time."""
    spark = log.sparkSession
    ensure_checkpoint_dir(spark)
    for name, schema in (("listeners", LISTENERS), ("days", DAYS)):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{target}/{name}")
    days = listening_days(log).checkpoint()
    known = spark.read.schema(LISTENERS).parquet(f"{target}/listeners")
    highest = known.agg(F.max("number")).first()[0]
    new = days.select("user_id").distinct().join(known, "user_id", "left_anti")
    surrogate_key(new, "number", ["user_id"], start=0 if highest is None else highest + 1) \
        .select("user_id", "number").write.mode("append").parquet(f"{target}/listeners")
    known = spark.read.schema(LISTENERS).parquet(f"{target}/listeners")
    days.join(known, "user_id").groupBy("play_date", F.bitmap_bucket_number("number").alias("bucket")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits")) \
        .write.mode("append").parquet(f"{target}/days")


def active_listeners(spark: SparkSession, target: str) -> DataFrame:
    """Distinct listeners on each day with plays, and in the 7 and 28 days that
    end with it, from the stored bitmaps alone."""
    days = spark.read.schema(DAYS).parquet(f"{target}/days").groupBy("play_date", "bucket").agg(F.bitmap_or_agg("bits").alias("bits"))
    # Each day counts towards the days up to four weeks on.
    shared = days.withColumn("ago", F.explode(F.sequence(F.lit(0), F.lit(27)))) \
        .select(F.date_add("play_date", F.col("ago")).alias("play_date"), "bucket", "bits", "ago") \
        .join(days.select("play_date").distinct(), "play_date")
    spans = {"listeners_1d": 1, "listeners_7d": 7, "listeners_28d": 28}
    merged = shared.groupBy("play_date", "bucket").agg(*[
        F.bitmap_count(F.bitmap_or_agg(F.when(F.col("ago") < span, F.col("bits")))).alias(name) for name, span in spans.items()])
    return merged.groupBy("play_date").agg(*[F.sum(name).alias(name) for name in spans])


ACTIVE_LISTENERS_SQL = """WITH d AS (
  SELECT DISTINCT CAST(make_timestamp(ts * 1000) AS DATE) AS play_date, userId FROM play_log WHERE page = 'NextSong' AND userId <> '')
SELECT a.play_date, count(DISTINCT b.userId) FILTER (WHERE b.play_date = a.play_date) AS listeners_1d,
       count(DISTINCT b.userId) FILTER (WHERE b.play_date > a.play_date - 7) AS listeners_7d, count(DISTINCT b.userId) AS listeners_28d
FROM (SELECT DISTINCT play_date FROM d) a JOIN d b ON b.play_date BETWEEN a.play_date - 27 AND a.play_date GROUP BY 1"""


def run_active_listeners(spark: SparkSession, source: str) -> DataFrame:
    """The log's files are taken in month by month of their delivery."""
    log, target = P.load_log(spark, source), new_run_dir(spark, "active_listeners")
    month = F.trunc("file_date", "month")
    for (first,) in log.select(month).distinct().orderBy(month).collect():
        add_listeners(log.where((F.col("file_date") >= first) & (F.col("file_date") < F.add_months(F.lit(first), 1))), target)
    return active_listeners(spark, target)


def listener_retention(log: DataFrame) -> DataFrame:
    """For the listeners who started in each week (from Monday), how many play
    in every later week.  Weeks per listener are few, so one grouping by
    listener gives both the first week and all others."""
    weeks = listening_days(log).groupBy("user_id").agg(F.collect_set(F.date_trunc("week", "play_date").cast("date")).alias("weeks"))
    active = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")) \
        .groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active"))
    # From here on there is a row per pair of weeks.
    cohorts = active.withColumn("last", F.max("week").over(Window.partitionBy())).where("week = cohort_week") \
        .select("cohort_week", F.col("active").alias("cohort_size"),
                F.explode(F.sequence(F.lit(0), (F.datediff("last", "cohort_week") / 7).cast("int"))).alias("weeks_since"))
    later = active.select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"), "active")
    return cohorts.join(later, ["cohort_week", "weeks_since"], "left").select(
        "cohort_week", "weeks_since", "cohort_size", F.coalesce("active", F.lit(0)).alias("active"),
        (F.coalesce("active", F.lit(0)) / F.col("cohort_size")).alias("retention"))


LISTENER_RETENTION_SQL = """WITH p AS (
  SELECT DISTINCT userId, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week FROM play_log
  WHERE page = 'NextSong' AND userId <> ''),
f AS (SELECT userId, min(week) AS cohort_week FROM p GROUP BY 1),
c AS (SELECT cohort_week, count(*) AS cohort_size FROM f GROUP BY 1),
g AS (SELECT cohort_week, cohort_size, CAST(unnest(range(0, (SELECT max(week) FROM p) - cohort_week + 1, 7)) // 7 AS INTEGER) AS weeks_since FROM c),
a AS (SELECT cohort_week, (week - cohort_week) // 7 AS weeks_since, count(*) AS active FROM p JOIN f USING (userId) GROUP BY 1, 2)
SELECT g.cohort_week, g.weeks_since, g.cohort_size, coalesce(active, 0) AS active, coalesce(active, 0) / g.cohort_size AS retention
FROM g LEFT JOIN a USING (cohort_week, weeks_since)"""


def run_listener_retention(spark: SparkSession, source: str) -> DataFrame:
    return listener_retention(P.load_log(spark, source))
