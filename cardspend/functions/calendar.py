"""Calendar labels and time fields, computed without the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_label(date: Column | str) -> Column:
    """``yyyy-MM`` of a date."""
    d = _col(date)
    return F.concat(F.lpad(F.year(d).cast("string"), 4, "0"), F.lit("-"), F.lpad(F.month(d).cast("string"), 2, "0"))


def quarter_label(date: Column | str) -> Column:
    """Year and calendar quarter, such as ``2016-Q2``."""
    d = _col(date)
    return F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string"))


def iso_weekday(date: Column | str) -> Column:
    """ISO weekday of a date: Monday 1 to Sunday 7."""
    return F.weekday(_col(date)) + 1


# Display names of ISO weekdays 1-7, Monday first.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def weekday_name(day_of_week: Column | str) -> Column:
    """Name of an ISO weekday number; any other value, null included, is 'nothing'."""
    d = _col(day_of_week)
    expr = None
    for number, name in enumerate(WEEKDAY_NAMES, start=1):
        expr = (F.when(d == number, F.lit(name)) if expr is None
                else expr.when(d == number, F.lit(name)))
    return expr.otherwise(F.lit("nothing"))


def _hms_seconds(time: Column) -> Column:
    return (F.substring(time, 1, 2).try_cast("int") * 3600
            + F.substring(time, 4, 2).try_cast("int") * 60
            + F.substring(time, 7, 2).try_cast("int"))


def event_time(date: Column | str, time: Column | str) -> Column:
    """UTC timestamp of a date plus an ``HH-mm-ss`` time.

    Built arithmetically so that the result does not depend on the session
    time zone. Expects inputs that passed validation.
    """
    d, t = _col(date), _col(time)
    return F.timestamp_seconds(F.unix_date(d).cast("long") * SECONDS_PER_DAY + _hms_seconds(t))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC."""
    secs = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(secs / SECONDS_PER_DAY).cast("int"))


def utc_hyphen_time(ts: Column | str) -> Column:
    """``HH-mm-ss`` of a timestamp in UTC, fractions of a second dropped."""
    sod = F.pmod(F.unix_seconds(_col(ts)), F.lit(SECONDS_PER_DAY))
    return F.format_string("%02d-%02d-%02d", (sod / 3600).cast("int"),
                           ((sod % 3600) / 60).cast("int"), (sod % 60).cast("int"))


def from_timestamps(df, ts_col: str = "ts"):
    """Add transaction ``date``, hyphenated ``time`` and ISO ``day_of_week``
    derived from a timestamp column (in UTC), so any timestamped table can be
    handled as transactions."""
    d = utc_date(ts_col)
    return df.withColumns({"date": d, "time": utc_hyphen_time(ts_col), "day_of_week": iso_weekday(d)})
