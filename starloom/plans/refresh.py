"""A stored report of plays per day that follows a folder of daily log files.

Each run lists the folder's files without opening them and compares their names,
sizes and times with those of the run before.  Only days whose files are new or
changed are read; all other days keep their stored number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans import plays as P
from starloom.session import new_version
from starloom.sources.files import current_version, list_files

REPORT = "event_date date, status string, plays long, files long"


def day_files(spark: SparkSession, folder: str) -> DataFrame:
    """event_date and a digest of the names, sizes and times of the day's files
    below ``folder``/event_date=<day>."""
    day = F.to_date(F.regexp_extract("path", r"/event_date=([0-9-]+)/", 1))
    return list_files(spark, folder, "*.parquet").groupBy(day.alias("event_date")).agg(
        F.xxhash64(F.sort_array(F.collect_list(F.struct("path", "length", "modificationTime")))).alias("files"))


def refresh_daily_report(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Bring the report below ``target`` up to date and return it: event_date,
    status (new, changed, unchanged or removed since the last run) and plays,
    with repeated events counted once; removed days have none.

    Report and inventory are one table, so a run that is stopped leaves both as
    they were.  Days are few, so their list is handled on the driver.
    """
    try:
        stored = spark.read.schema(REPORT).parquet(current_version(spark, target)).where("status <> 'removed'")
    except FileNotFoundError:
        stored = spark.createDataFrame([], REPORT)
    before = stored.select("event_date", F.col("files").alias("files_before"), F.col("plays").alias("plays_before"))
    status = F.when(F.col("files").isNull(), "removed").when(F.col("files_before").isNull(), "new") \
        .when(F.col("files") != F.col("files_before"), "changed").otherwise("unchanged")
    days = day_files(spark, folder).join(before, "event_date", "full").withColumn("status", status).collect()
    fresh = [r["event_date"] for r in days if r["status"] in ("new", "changed")]
    counts = {}
    if fresh:
        log = spark.read.parquet(folder).where(F.col("event_date").isin(fresh) & (F.col("page") == "NextSong"))
        counts = dict(log.select("event_date", *P.EVENT_COLUMNS).distinct().groupBy("event_date").count().collect())
    rows = [(r["event_date"], r["status"], None if r["status"] == "removed" else r["plays_before"] if r["status"] == "unchanged"
             else counts.get(r["event_date"], 0), r["files"]) for r in days]
    version = new_version(target)
    spark.createDataFrame(rows, REPORT).coalesce(1).write.parquet(version)
    return spark.read.schema(REPORT).parquet(version).drop("files")
