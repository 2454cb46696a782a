"""The play log as a stream of daily files.

Daily play-log files land in an inbox folder in delivery order.  A row can
arrive days after its event and can be delivered again in a later file, so
every stream here first turns the rows into distinct *events*: the delivery
day is dropped and exact repeats are removed by Spark's streaming
de-duplication.  The de-duplication is keyed by the whole row plus its event
time and bounded by an event-time watermark (``lateness``), so its state
holds only the events of the last ``lateness`` and spreads evenly over the
state partitions whatever the share of one user.  ``lateness`` must exceed
the longest delivery delay; rows older than the watermark are dropped.

Three jobs consume the distinct events, and a fourth needs none:

* ``start_play_fact_stream`` appends the play fact to a Parquet lake
  partitioned by year and month (the file sink commits each batch exactly
  once through its metadata log).
* ``start_daily_plays_stream`` counts plays per UTC day of event time.
* ``start_activity_stream`` summarises each user's activity for sessions.
* ``start_hourly_listeners_stream`` keeps, per hour of event time, a
  HyperLogLog sketch of the listening users.  Sketch union ignores repeats
  and order, so it reads the raw rows without de-duplication, keeps no
  Spark state and counts late rows of any age.

The last three write, for every micro-batch, only the batch's partial
aggregates, through a ``PartialLog`` (``starloom.streaming.partials``): one
committed folder per batch, with a merged snapshot every ``group_size``
batches.  A batch that is run again after a failure writes the same rows to
a new attempt folder and exactly one attempt is read, so a restart neither
loses nor repeats anything, and Spark's own state stays limited to the
de-duplication.  The readers (``read_daily_plays``, ``read_activity_sessions``)
combine the newest snapshot and the batches after it into the final answer
at any point of the stream, including days and sessions that may still grow.

All streams take the checkpoint folder from the caller; it must be on
storage every executor and the driver can reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.time import from_epoch_ms
from starloom.plans import plays as P
from starloom.sources.tables import PLAY_LOG_SCHEMA
from starloom.streaming.partials import DEFAULT_GROUP_SIZE, PartialLog

DEFAULT_LATENESS = "7 days"
DEFAULT_GAP_MINUTES = 30


# --------------------------------------------------------------------------- source

def read_play_stream(spark: SparkSession, inbox: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of play-log rows from the Parquet files arriving under ``inbox``.

    The schema is declared, so a file with drifting types fails the batch
    instead of changing the stream's columns.  Files are taken oldest first;
    ``max_files_per_trigger`` bounds the size of one micro-batch.
    """
    reader = spark.readStream.schema(PLAY_LOG_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(inbox)


def distinct_events(stream: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Distinct events of a play-log stream, with ``event_time`` (UTC) added.

    Rows equal in every column but the delivery day count once.  Event time
    carries the watermark, so the de-duplication state of events older than
    ``lateness`` behind the newest event is dropped.
    """
    events = stream.select(*P.EVENT_COLUMNS).withColumn("event_time", F.timestamp_millis("ts"))
    return events.withWatermark("event_time", lateness).dropDuplicates([*P.EVENT_COLUMNS, "event_time"])


def _start(writer, checkpoint: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


# --------------------------------------------------------------------------- play fact

def start_play_fact_stream(spark: SparkSession, inbox: str, catalog: DataFrame, target: str, checkpoint: str,
                           lateness: str = DEFAULT_LATENESS, max_files_per_trigger: int | None = None,
                           available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Append the play fact of newly arrived files to the lake at ``target``.

    Plays are joined to the static catalog as in the batch fact (one row per
    play and distinct matching song/artist pair, NULL ids without a match);
    the catalog is re-read each batch, so catalog growth is picked up.  The
    lake is partitioned by the year and month of the play.
    """
    plays = distinct_events(read_play_stream(spark, inbox, max_files_per_trigger), lateness)
    fact = P.songplays(plays.where(F.col("page") == "NextSong"), catalog)
    fact = fact.withColumns({"year": F.year("start_time"), "month": F.month("start_time")})
    writer = (fact.writeStream.format("parquet").outputMode("append")
              .option("path", target).partitionBy("year", "month"))
    return _start(writer, checkpoint, available_now, processing_time)


def read_play_fact(spark: SparkSession, target: str) -> DataFrame:
    """The committed rows of the streamed play fact."""
    return spark.read.parquet(target).select(*P.FACT_COLUMNS)


# --------------------------------------------------------------------------- plays per day

DAILY_PARTIAL_SCHEMA = T.StructType([T.StructField("play_date", T.DateType()), T.StructField("plays", T.LongType())])


def _merge_daily(rows: DataFrame) -> DataFrame:
    return rows.groupBy("play_date").agg(F.sum("plays").cast("bigint").alias("plays"))


def daily_plays_log(spark: SparkSession, target: str, group_size: int = DEFAULT_GROUP_SIZE) -> PartialLog:
    return PartialLog(spark, target, DAILY_PARTIAL_SCHEMA, _merge_daily, group_size)


def start_daily_plays_stream(spark: SparkSession, inbox: str, target: str, checkpoint: str,
                             lateness: str = DEFAULT_LATENESS, max_files_per_trigger: int | None = None,
                             available_now: bool = True, processing_time: str | None = None,
                             group_size: int = DEFAULT_GROUP_SIZE) -> StreamingQuery:
    """Count plays per UTC day of event time, batch by batch, into ``target``.

    Each batch's distinct new plays are counted per day (a partial
    aggregate, combined on the map side), so one batch writes at most one
    row per day it touches; every ``group_size`` batches the counts so far
    are merged into a snapshot.
    """
    plays = distinct_events(read_play_stream(spark, inbox, max_files_per_trigger), lateness)
    plays = plays.where(F.col("page") == "NextSong").select("ts")
    log = daily_plays_log(spark, target, group_size)

    def write(batch: DataFrame, batch_id: int) -> None:
        log.write(P.plays_per_day(batch).coalesce(1), batch_id)

    return _start(plays.writeStream.foreachBatch(write), checkpoint, available_now, processing_time)


def read_daily_plays(spark: SparkSession, target: str) -> DataFrame:
    """Plays per day so far: the per-batch counts summed per day."""
    return daily_plays_log(spark, target).read()


# --------------------------------------------------------------------------- activity sessions

ACTIVITY_PARTIAL_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("bucket", T.LongType()),
    T.StructField("first_ts", T.LongType()), T.StructField("last_ts", T.LongType()),
    T.StructField("events", T.LongType()), T.StructField("plays", T.LongType()),
    T.StructField("gap_ms", T.LongType()),
])


def _merge_buckets(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id", "bucket").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.sum("events").cast("bigint").alias("events"), F.sum("plays").cast("bigint").alias("plays"),
        F.max("gap_ms").alias("gap_ms"))


SESSION_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("session_start", T.TimestampNTZType()),
    T.StructField("session_end", T.TimestampNTZType()), T.StructField("events", T.LongType()),
    T.StructField("plays", T.LongType()),
])

_UNIT_MS = {"millisecond": 1, "second": 1000, "minute": 60_000, "hour": 3_600_000, "day": 86_400_000,
            "week": 604_800_000}


def interval_ms(text: str) -> int:
    """Milliseconds of a delay written as ``"<n> <unit>"`` (``"7 days"``)."""
    number, unit = text.strip().split()
    return int(float(number) * _UNIT_MS[unit.lower().rstrip("s")])


def settle_sessions(buckets: DataFrame, lateness_ms: int) -> tuple[DataFrame, DataFrame]:
    """Split merged buckets into finished sessions and the buckets of
    sessions that may still grow.

    Later events are never older than the newest event time minus the
    lateness (older ones are dropped by the stream), so a session whose last
    event plus the gap lies before that point can neither be extended nor
    joined to another one: it is final.
    """
    numbered = _number_sessions(buckets)
    sessions = _session_totals(numbered)
    newest = buckets.agg(F.max("last_ts").alias("newest")).scalar()
    done = sessions.where(F.col("last_ts") + F.col("gap_ms") < newest - F.lit(lateness_ms))
    still_open = numbered.join(done.select("user_id", "session_no"), ["user_id", "session_no"], "left_anti")
    return _present_sessions(done), still_open.select(*[f.name for f in ACTIVITY_PARTIAL_SCHEMA.fields])


def activity_log(spark: SparkSession, target: str, group_size: int = DEFAULT_GROUP_SIZE,
                 lateness: str = DEFAULT_LATENESS) -> PartialLog:
    lateness_ms = interval_ms(lateness)
    return PartialLog(spark, target, ACTIVITY_PARTIAL_SCHEMA, _merge_buckets, group_size,
                      settle=lambda buckets: settle_sessions(buckets, lateness_ms))


def activity_buckets(events: DataFrame, gap_ms: int) -> DataFrame:
    """Summarise logged-in events per user and time bucket of width ``gap_ms``.

    Two events of one bucket are less than the gap apart, so they always
    belong to the same session; a bucket can therefore stand for its events
    when sessions are formed.  A user yields at most one row per bucket
    (48 a day for a thirty-minute gap) however many events it logs, which
    is what keeps a very active user from landing whole in one task.
    """
    logged_in = events.where(F.col("userId").isNotNull() & (F.col("userId") != ""))
    return logged_in.groupBy(
        F.col("userId").alias("user_id"), F.floor(F.col("ts") / F.lit(gap_ms)).alias("bucket"),
    ).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("page") == "NextSong", 1)).alias("plays"),
    ).withColumn("gap_ms", F.lit(gap_ms).cast("bigint"))


def sessions_from_buckets(buckets: DataFrame) -> DataFrame:
    """Sessions from bucket summaries: per user, buckets in time order start
    a new session where the bucket's first event is more than the gap after
    the previous bucket's last event (exactly the gap stays in the session).

    ``session_end`` is the last event time plus the gap.  The window is per
    user, over buckets rather than events, so its size is bounded by the
    user's active time, not by its number of events.
    """
    return _present_sessions(_session_totals(_number_sessions(buckets)))


def _number_sessions(buckets: DataFrame) -> DataFrame:
    """Merged buckets with the number of their session within the user."""
    merged = _merge_buckets(buckets)
    by_user = Window.partitionBy("user_id").orderBy("bucket")
    starts = merged.withColumn(
        "starts_session",
        F.coalesce((F.col("first_ts") - F.lag("last_ts").over(by_user)) > F.col("gap_ms"), F.lit(True)).cast("int"),
    )
    return starts.withColumn(
        "session_no", F.sum("starts_session").over(by_user.rowsBetween(Window.unboundedPreceding, 0)))


def _session_totals(numbered: DataFrame) -> DataFrame:
    return numbered.groupBy("user_id", "session_no").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.max("gap_ms").alias("gap_ms"),
        F.sum("events").cast("bigint").alias("events"), F.sum("plays").cast("bigint").alias("plays"),
    )


def _present_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.select(
        "user_id",
        from_epoch_ms("first_ts", precision="ms").alias("session_start"),
        from_epoch_ms(F.col("last_ts") + F.col("gap_ms"), precision="ms").alias("session_end"),
        "events", "plays",
    )


def start_activity_stream(spark: SparkSession, inbox: str, target: str, checkpoint: str,
                          gap_minutes: int = DEFAULT_GAP_MINUTES, lateness: str = DEFAULT_LATENESS,
                          max_files_per_trigger: int | None = None, available_now: bool = True,
                          processing_time: str | None = None, group_size: int = DEFAULT_GROUP_SIZE) -> StreamingQuery:
    """Write each batch's per-user activity buckets to ``target``; every
    ``group_size`` batches the buckets so far are merged into a snapshot."""
    gap_ms = int(gap_minutes) * 60_000
    events = distinct_events(read_play_stream(spark, inbox, max_files_per_trigger), lateness)
    events = events.select("userId", "ts", "page")
    log = activity_log(spark, target, group_size, lateness)

    def write(batch: DataFrame, batch_id: int) -> None:
        log.write(activity_buckets(batch, gap_ms), batch_id)

    return _start(events.writeStream.foreachBatch(write), checkpoint, available_now, processing_time)


def read_activity_sessions(spark: SparkSession, target: str) -> DataFrame:
    """Activity sessions so far: the finished sessions set aside at
    snapshots, and the sessions of the buckets still open."""
    settled, still_open = activity_log(spark, target).read_with_settled(SESSION_SCHEMA)
    return settled.unionByName(sessions_from_buckets(still_open))


# --------------------------------------------------------------------------- distinct listeners per hour

# Sketch size (log2 of its buckets) of the hourly listener counts: 2^12
# buckets give a relative standard error of about 1.6% (about 3.3% at two
# standard errors); counts up to a few hundred are kept exactly.
DEFAULT_LG_CONFIG_K = 12

HOURLY_SKETCH_SCHEMA = T.StructType([T.StructField("play_hour", T.TimestampNTZType()),
                                     T.StructField("sketch", T.BinaryType())])


def _merge_hourly(rows: DataFrame) -> DataFrame:
    return rows.groupBy("play_hour").agg(F.hll_union_agg("sketch").alias("sketch"))


def hourly_listeners_log(spark: SparkSession, target: str, group_size: int = DEFAULT_GROUP_SIZE) -> PartialLog:
    return PartialLog(spark, target, HOURLY_SKETCH_SCHEMA, _merge_hourly, group_size)


def hourly_listener_sketches(plays: DataFrame, lg_config_k: int = DEFAULT_LG_CONFIG_K) -> DataFrame:
    """One sketch of the logged-in listeners per UTC hour of event time
    (partial aggregation on the map side, one row per hour afterwards)."""
    return (plays.where(P.logged_in(plays))
            .groupBy(F.date_trunc("hour", from_epoch_ms("ts")).alias("play_hour"))
            .agg(F.hll_sketch_agg("userId", lg_config_k).alias("sketch")))


def start_hourly_listeners_stream(spark: SparkSession, inbox: str, target: str, checkpoint: str,
                                  lg_config_k: int = DEFAULT_LG_CONFIG_K, max_files_per_trigger: int | None = None,
                                  available_now: bool = True, processing_time: str | None = None,
                                  group_size: int = DEFAULT_GROUP_SIZE) -> StreamingQuery:
    """Sketch the distinct listening users per hour of event time into ``target``.

    Each batch writes one fixed-size sketch per hour it touches; every
    ``group_size`` batches the sketches so far are merged per hour into a
    snapshot, so the stored state is bounded by the hours covered.
    """
    rows = read_play_stream(spark, inbox, max_files_per_trigger)
    plays = rows.where(F.col("page") == "NextSong").select("ts", "userId")
    log = hourly_listeners_log(spark, target, group_size)

    def write(batch: DataFrame, batch_id: int) -> None:
        log.write(hourly_listener_sketches(batch, lg_config_k), batch_id)

    return _start(plays.writeStream.foreachBatch(write), checkpoint, available_now, processing_time)


def read_hourly_listeners(spark: SparkSession, target: str) -> DataFrame:
    """Approximate distinct listeners per hour so far: the union of every
    batch's sketch of that hour, estimated."""
    merged = hourly_listeners_log(spark, target).read()
    return merged.select("play_hour", F.hll_sketch_estimate("sketch").alias("listeners"))
