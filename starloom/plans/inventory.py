"""Table inventories, column summaries, tickets and event properties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import aggregates
from starloom.sources.tables import read_table

# Inputs of the play, log and arrivals jobs, plus tickets and posts.
JOB_INPUTS = ["play_log", "song_catalog", "access_log_lines", "arrival_records", "label_lines",
              "state_population", "city_demographics", "city_temperatures", "tickets", "posts"]


def run_table_counts(spark: SparkSession, source: str) -> DataFrame:
    """Row count of every job input (counts come from Parquet metadata
    where Spark can use it)."""
    return aggregates.table_counts({t: read_table(spark, source, t) for t in JOB_INPUTS})


TABLE_COUNTS_SQL = " UNION ALL ".join(f"SELECT '{t}' AS \"table\", count(*) AS row_count FROM {t}" for t in JOB_INPUTS)

LINEITEM_MEASURES = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]


def run_describe_columns(spark: SparkSession, source: str) -> DataFrame:
    return aggregates.describe_columns(read_table(spark, source, "lineitem"), LINEITEM_MEASURES)


DESCRIBE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM lineitem" for c in LINEITEM_MEASURES)


def event_props_columns(events: DataFrame) -> DataFrame:
    """The integer property ``k`` of each event's JSON object as a column;
    NULL when the text is not an object, lacks ``k`` or ``k`` is not an
    integer."""
    props = F.from_json(F.col("props"), "k bigint", {"mode": "PERMISSIVE"})
    return events.select("event_id", "event_type", props["k"].alias("k"))


EVENT_PROPS_COLUMNS_SQL = """SELECT event_id, event_type,
  CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT' AND json_type(props, '$.k') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract(props, '$.k') AS BIGINT) END AS k FROM events"""


def run_event_props_columns(spark: SparkSession, source: str) -> DataFrame:
    return event_props_columns(read_table(spark, source, "events"))


def ticket_price_summary(tickets: DataFrame) -> DataFrame:
    """Per sporting event: tickets, sold tickets, price range and exact mean."""
    return tickets.groupBy("sporting_event_id").agg(
        F.count(F.lit(1)).alias("tickets"), F.count("ticketholder_id").alias("sold"),
        F.min("ticket_price").alias("min_price"), F.max("ticket_price").alias("max_price"),
        (F.sum("ticket_price").cast("double") / F.count("ticket_price")).alias("mean_price"),
    )


TICKET_PRICE_SUMMARY_SQL = """SELECT sporting_event_id, count(*) AS tickets, count(ticketholder_id) AS sold,
       min(ticket_price) AS min_price, max(ticket_price) AS max_price, CAST(avg(ticket_price) AS DOUBLE) AS mean_price
FROM tickets GROUP BY sporting_event_id"""


def run_ticket_price_summary(spark: SparkSession, source: str) -> DataFrame:
    return ticket_price_summary(read_table(spark, source, "tickets", declared=True))
