"""Reports and copies that follow a changing source.  All rows are made up."""

import datetime
import uuid

from pyspark.sql import functions as F

from starloom.plans import plays as P
from starloom.plans.refresh import refresh_daily_report
from starloom.session import new_run_dir

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_report_reads_only_new_and_changed_days(spark, odd):
    root = new_run_dir(spark, "t_refresh")
    log = P.load_log(spark, odd).limit(50).withColumn("page", F.lit("NextSong")).dropDuplicates(P.EVENT_COLUMNS).checkpoint()
    plays = log.count()

    def write(rows, day):
        rows.coalesce(1).write.mode("append").parquet(f"{root}/log/event_date={day}")

    def report():
        return {str(r.event_date): (r.status, r.plays) for r in refresh_daily_report(spark, f"{root}/log", f"{root}/report").collect()}

    write(log, "2024-03-01")
    write(log.withColumn("page", F.lit("Home")), "2024-03-02")
    assert report() == {"2024-03-01": ("new", plays), "2024-03-02": ("new", 0)}
    write(log, "2024-03-02")
    write(log.withColumn("ts", F.lit(1)), "2024-03-03")
    found = report()
    assert found["2024-03-01"] == ("unchanged", plays) and found["2024-03-02"] == ("changed", plays) and found["2024-03-03"][0] == "new"
    write(log, "2024-03-02")  # delivered again: the same events
    assert report()["2024-03-02"] == ("changed", plays)
    assert {status for status, _ in report().values()} == {"unchanged"}
