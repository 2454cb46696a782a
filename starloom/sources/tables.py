"""Input tables as Parquet datasets, with declared schemas for the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw play log: one row per logged page event of the streaming service.
PLAY_LOG_SCHEMA = T.StructType(
    [
        T.StructField("artist", T.StringType()),
        T.StructField("auth", T.StringType()),
        T.StructField("firstName", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("itemInSession", T.IntegerType()),
        T.StructField("lastName", T.StringType()),
        T.StructField("length", T.DoubleType()),
        T.StructField("level", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("registration", T.DoubleType()),
        T.StructField("sessionId", T.LongType()),
        T.StructField("song", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("ts", T.LongType()),
        T.StructField("userAgent", T.StringType()),
        T.StructField("userId", T.StringType()),
        T.StructField("file_date", T.DateType()),
    ]
)

# Song catalog: one row per song record.
SONG_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("num_songs", T.IntegerType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("artist_latitude", T.DoubleType()),
        T.StructField("artist_longitude", T.DoubleType()),
        T.StructField("artist_location", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
    ]
)

# Ticket export rows, as loaded into the staging table.
TICKETS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.DoubleType()),
        T.StructField("sporting_event_id", T.DoubleType()),
        T.StructField("sport_location_id", T.DoubleType()),
        T.StructField("seat_level", T.DecimalType(1, 0)),
        T.StructField("seat_section", T.StringType()),
        T.StructField("seat_row", T.StringType()),
        T.StructField("seat", T.StringType()),
        T.StructField("ticketholder_id", T.DoubleType()),
        T.StructField("ticket_price", T.DecimalType(8, 2)),
    ]
)

DECLARED = {
    "play_log": PLAY_LOG_SCHEMA,
    "song_catalog": SONG_CATALOG_SCHEMA,
    "tickets": TICKETS_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, declared: bool = False) -> DataFrame:
    """Read table ``name`` from the folder ``base``.

    With ``declared=True`` the table is read with its declared schema instead
    of the one stored in the files, so a drifting producer cannot change the
    types downstream.
    """
    reader = spark.read
    if declared and name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(base, name))
