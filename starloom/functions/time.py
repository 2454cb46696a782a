"""Decoding epoch numbers and taking dates apart.

All results are ``timestamp_ntz`` or ``date`` values computed without the
session time zone, so a job gives the same answer whatever zone the cluster
runs in.  Epoch numbers are read as UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_epoch_ms(c, precision: str = "s") -> Column:
    """Epoch milliseconds (UTC) to ``timestamp_ntz``.

    ``precision="s"`` truncates to the whole second (towards the past);
    ``precision="ms"`` keeps the milliseconds.
    """
    c = _col(c)
    if precision == "ms":
        return F.timestamp_add("MILLISECOND", c, _epoch_ntz())
    if precision == "s":
        return F.timestamp_add("SECOND", F.floor(c / F.lit(1000)), _epoch_ntz())
    raise ValueError(f"unknown precision {precision!r}")


def from_epoch_s(c) -> Column:
    """Epoch seconds (UTC) to ``timestamp_ntz``."""
    return F.timestamp_add("SECOND", _col(c).cast("bigint"), _epoch_ntz())


def utc_date_of_ms(c) -> Column:
    """Calendar date (UTC) of an epoch-millisecond value."""
    return F.to_date(from_epoch_ms(c))


def weekday(c, numbering: str = "sun1") -> Column:
    """Day of the week under one of four numberings.

    ``sun1``: Sunday 1 .. Saturday 7; ``sun0``: Sunday 0 .. Saturday 6;
    ``mon0``: Monday 0 .. Sunday 6; ``iso``: Monday 1 .. Sunday 7.
    """
    c = _col(c)
    if numbering == "sun1":
        return F.dayofweek(c)
    if numbering == "sun0":
        return F.dayofweek(c) - 1
    if numbering == "mon0":
        return F.weekday(c)
    if numbering == "iso":
        return F.weekday(c) + 1
    raise ValueError(f"unknown weekday numbering {numbering!r}")


def date_parts(c, weekday_numbering: str = "sun1") -> dict[str, Column]:
    """Hour, day of month, ISO week, month, calendar year and weekday."""
    c = _col(c)
    return {
        "hour": F.hour(c),
        "day": F.dayofmonth(c),
        "week": F.weekofyear(c),
        "month": F.month(c),
        "year": F.year(c),
        "weekday": weekday(c, weekday_numbering),
    }


def date_key(c) -> Column:
    """A date as the integer ``yyyyMMdd``, e.g. 20200203."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def from_day_offset(c, epoch: str = "1960-01-01") -> Column:
    """A day number counted from ``epoch`` to a date; NULL and NaN give NULL."""
    c = _col(c)
    present = c.isNotNull() & ~F.isnan(c.cast("double"))
    return F.when(present, F.date_add(F.lit(epoch).cast("date"), c.cast("int")))


def convert_dates(c, to: str, fmt: str | None = None) -> Column:
    """Text to timestamp, timestamp to date, or date to text.

    ``to`` is ``"timestamp"``, ``"date"`` or ``"text"``; unparseable text
    gives NULL instead of failing the job.
    """
    c = _col(c)
    if to == "timestamp":
        return F.try_to_timestamp(c, F.lit(fmt)) if fmt else F.try_to_timestamp(c)
    if to == "date":
        return F.to_date(c)
    if to == "text":
        return F.date_format(c, fmt or "yyyy-MM-dd")
    raise ValueError(f"unknown target {to!r}")
