"""Web-server access logs: parse raw lines, quarantine bad ones, report.

Lines that do not parse are kept, unchanged, in a quarantine table so they
are counted rather than lost.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import ordering
from starloom.operators.text import ACCESS_LOG_COLUMNS, parse_access_log
from starloom.session import new_run_dir, new_version
from starloom.sources.tables import read_table


def requests(lines: DataFrame) -> DataFrame:
    """Typed request records of the lines that parse (repeats kept)."""
    return parse_access_log(lines).where("is_valid").select(*ACCESS_LOG_COLUMNS)


def ingest_access_log(lines: DataFrame, target: str) -> dict:
    """Parse every line once and write the result, as a new version below
    ``target``, to ``parsed``,
    partitioned by validity: the ``status=valid`` part is the requests
    table (read back through a partition filter, so it is written only
    once), and the raw line is kept only on invalid rows.  The invalid
    lines, unchanged, are also written to ``quarantine`` and the counts of
    valid and invalid lines to ``counts``.
    """
    spark, target = lines.sparkSession, new_version(target)
    parsed = parse_access_log(lines)
    status = F.when(F.col("is_valid"), F.lit("valid")).otherwise(F.lit("invalid"))
    parsed.select(*ACCESS_LOG_COLUMNS, F.when(~F.col("is_valid"), F.col("line")).alias("line"),
                  status.alias("status")).write.mode("errorifexists").partitionBy("status").parquet(f"{target}/parsed")
    staged = spark.read.parquet(f"{target}/parsed")
    staged.where(F.col("status") == "invalid").select(F.col("line").alias("value")).write.mode(
        "errorifexists").parquet(f"{target}/quarantine")
    counts = staged.groupBy((F.col("status") == "valid").alias("is_valid")).agg(F.count(F.lit(1)).alias("lines"))
    counts.write.mode("errorifexists").parquet(f"{target}/counts")
    return {"requests": staged.where(F.col("status") == "valid").select(*ACCESS_LOG_COLUMNS),
            "quarantine": spark.read.parquet(f"{target}/quarantine"),
            "counts": spark.read.parquet(f"{target}/counts")}


def top_requests(req: DataFrame, by: str = "host", k: int = 10) -> DataFrame:
    """The ``k`` hosts or endpoints with the most requests."""
    if by not in ("host", "endpoint"):
        raise ValueError("by must be 'host' or 'endpoint'")
    counts = req.groupBy(F.col(by).alias("value")).agg(F.count(F.lit(1)).alias("requests"))
    return ordering.top_k(counts, [F.col("requests").desc(), F.col("value").asc_nulls_last()], k).select(
        "rank", "value", "requests")


def largest_responses(req: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` requests with the largest sizes, compared as numbers."""
    return ordering.top_k(req.select("endpoint", "content_size"),
                          [F.col("content_size").desc(), F.col("endpoint").asc_nulls_last()], k).select(
        "rank", "endpoint", "content_size")


_LOG_PATTERN = r"""^(\S+) (\S+) (\S+) \[(\d{2}/\w{3}/\d{4}:\d{2}:\d{2}:\d{2}) ([+-])(\d{2})(\d{2})\] "(\S+) (\S+)(?: (\S+))?" (\d{3}) (\d+|-)"""
_VALID = f"regexp_matches(value, '{_LOG_PATTERN}')"


def _field(i: int) -> str:
    # DuckDB numbers at most 9 groups, so later groups are reached by making
    # the first nine non-capturing.
    pattern = _LOG_PATTERN
    if i > 9:
        for _ in range(9):
            pattern = re.sub(r"\((?!\?)", "(?:", pattern, count=1)
        i -= 9
    return f"regexp_extract(value, '{pattern}', {i})"


REQUESTS_CTE = f"""req AS (
  SELECT {_field(1)} AS host, {_field(2)} AS client_identd, {_field(3)} AS user_id,
         strptime({_field(4)}, '%d/%b/%Y:%H:%M:%S')
           - to_minutes((CAST({_field(6)} AS INT) * 60 + CAST({_field(7)} AS INT))
                        * CASE WHEN {_field(5)} = '-' THEN -1 ELSE 1 END) AS ts,
         {_field(8)} AS method, {_field(9)} AS endpoint, NULLIF({_field(10)}, '') AS protocol,
         CAST({_field(11)} AS INT) AS response_code,
         CAST(CASE WHEN {_field(12)} = '-' THEN '0' ELSE {_field(12)} END AS BIGINT) AS content_size
  FROM access_log_lines WHERE {_VALID})"""

ACCESS_LOG_INGEST_SQL = f"WITH {REQUESTS_CTE} SELECT * FROM req"

TOP_REQUESTS_SQL = f"""WITH {REQUESTS_CTE}, c AS (SELECT host AS value, count(*) AS requests FROM req GROUP BY host)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, value) AS INT) AS rank, value, requests
FROM c ORDER BY requests DESC, value LIMIT 10"""


def run_access_log_ingest(spark: SparkSession, source: str) -> DataFrame:
    lines = read_table(spark, source, "access_log_lines")
    return ingest_access_log(lines, new_run_dir(spark, "access_log"))["requests"]


def run_top_requests(spark: SparkSession, source: str) -> DataFrame:
    return top_requests(requests(read_table(spark, source, "access_log_lines")))


def run_largest_responses(spark: SparkSession, source: str) -> DataFrame:
    return largest_responses(requests(read_table(spark, source, "access_log_lines")))
