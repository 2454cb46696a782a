"""Line items stored once for two kinds of search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.zorder import part_ranges, write_z_order
from starloom.session import new_run_dir
from starloom.sources.tables import read_table

KEYS = ["l_shipdate", "l_partkey"]


def search_two_keys(lines: DataFrame, target: str) -> DataFrame:
    """Store the line items for searches by ship date and by part, then look up
    the busiest month and the most ordered part.  ``rows_read`` counts the rows
    of all files whose range of values holds what is searched."""
    stored = write_z_order(lines, f"{target}/lineitem", KEYS)
    part_ranges(stored, KEYS).write.parquet(f"{target}/ranges")
    ranges = stored.sparkSession.read.parquet(f"{target}/ranges")
    found = []
    for key, value in (("l_shipdate", F.trunc("l_shipdate", "month")), ("l_partkey", F.col("l_partkey"))):
        top = stored.where(F.col(key).isNotNull()).groupBy(value.alias("value")).count().orderBy(F.desc("count"), "value").first()
        if top is None:
            continue
        low = F.lit(top["value"])
        if key == "l_shipdate":
            end, shown = F.add_months(low, 1), f"{top['value']:%Y-%m}"
            matching = (F.col(key) >= low) & (F.col(key) < end)
            holds = (F.col(f"{key}_high") >= low) & (F.col(f"{key}_low") < end)
        else:
            shown, matching = str(top["value"]), F.col(key) == low
            holds = (F.col(f"{key}_high") >= low) & (F.col(f"{key}_low") <= low)
        found.append((key, shown, stored.where(matching).count(), ranges.where(holds).agg(F.sum("rows")).first()[0]))
    return stored.sparkSession.createDataFrame(found, "search_key string, search_value string, matching_rows long, rows_read long")


def run_two_key_layout(spark: SparkSession, source: str) -> DataFrame:
    return search_two_keys(read_table(spark, source, "lineitem"), new_run_dir(spark, "two_key_layout"))
