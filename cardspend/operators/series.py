"""Gap-filled spending series per holder: recent days, recent calendar months
and the same weekday in recent weeks, each ending with today.

The points of a series are generated per holder row (``explode`` of a short
literal list), then filled by an equi-join on (name, period) with the
summary; missing periods count as 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardspend.operators.common import add_months, month_of, zero_if_null


def lookback(df: DataFrame, as_of: dt.date, n: int, unit: str = "days", column: str | None = None) -> DataFrame:
    """Rows of the ``n`` periods before ``as_of``'s, the current period excluded.

    ``unit`` is ``days`` (column ``date``), ``months`` (column ``month``,
    calendar months) or ``weeks`` (column ``date``, the same weekday as
    ``as_of`` in each earlier week). The lower bound is inclusive.
    """
    if unit == "days":
        c = F.col(column or "date")
        return df.where((c >= F.lit(as_of - dt.timedelta(days=n))) & (c < F.lit(as_of)))
    if unit == "months":
        return df.where(F.col(column or "month").isin(monthly_points(as_of, n)[:-1]))
    if unit == "weeks":
        return df.where(F.col(column or "date").isin(weekday_points(as_of, n)[:-1]))
    raise ValueError("unit must be days, months or weeks")


def daily_points(as_of: dt.date, days: int = 7) -> list[dt.date]:
    return [as_of - dt.timedelta(days=days - i) for i in range(days + 1)]


def monthly_points(as_of: dt.date, months: int = 3) -> list[str]:
    return [month_of(add_months(as_of, -months + i)) for i in range(months + 1)]


def weekday_points(as_of: dt.date, weeks: int = 5) -> list[dt.date]:
    return [as_of - dt.timedelta(days=7 * (weeks - i)) for i in range(weeks + 1)]


def _fill(spine: DataFrame, history: DataFrame, period: str, today_col: str,
          current) -> DataFrame:
    joined = spine.join(history, ["name", period], "left")
    total = F.when(F.col(period) == F.lit(current), F.col(today_col)).otherwise(
        zero_if_null(F.col("total_transaction")))
    return joined.select("name", period, total.cast("decimal(28,2)").alias("total"))


def daily_series(daily: DataFrame, today: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """``days`` earlier days from the daily summary, then ``sum_today`` on ``as_of``.

    ``today`` has one row per holder with ``sum_today`` (``spend_today``).
    """
    points = daily_points(as_of, days)
    spine = today.select("name", "sum_today",
                         F.explode(F.array(*[F.lit(d) for d in points])).alias("date"))
    hist = (daily.where((F.col("date") >= F.lit(points[0])) & (F.col("date") < F.lit(as_of)))
            .select("name", "date", "total_transaction"))
    return _fill(spine, hist, "date", "sum_today", as_of)


def monthly_series(monthly: DataFrame, mtd: DataFrame, as_of: dt.date, months: int = 3) -> DataFrame:
    """``months`` earlier calendar months, then the month to date of ``mtd``."""
    points = monthly_points(as_of, months)
    spine = mtd.select("name", "sum_this_month",
                       F.explode(F.array(*[F.lit(m) for m in points])).alias("month"))
    hist = (monthly.where(F.col("month").isin(points[:-1]))
            .select("name", "month", "total_transaction"))
    return _fill(spine, hist, "month", "sum_this_month", points[-1])


def weekday_series(day_of_week: DataFrame, today: DataFrame, as_of: dt.date, weeks: int = 5) -> DataFrame:
    """The same weekday in ``weeks`` earlier weeks, then today.

    Only summary rows filed under ``as_of``'s ISO weekday are used.
    """
    points = weekday_points(as_of, weeks)
    spine = today.select("name", "sum_today",
                         F.explode(F.array(*[F.lit(d) for d in points])).alias("date"))
    hist = (day_of_week.where((F.col("day_of_week") == as_of.isoweekday())
                              & F.col("date").isin(points[:-1]))
            .select("name", "date", "total_transaction"))
    return _fill(spine, hist, "date", "sum_today", as_of)
