"""Several sums per holder from one pass over history and today's purchases.

A page of a holder needs today's spend, the month so far and a few earlier periods.
Each is a conditional sum, so one grouping by name gives them all, for every
known holder, however many periods there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUM = "decimal(28,2)"


def between(start: dt.date, end: dt.date) -> Column:
    """Rows dated in [start, end)."""
    return (F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end))


def holder_sums(history: DataFrame, live: DataFrame, as_of: dt.date, periods: dict[str, Column]) -> DataFrame:
    """(name, sum_today, each period's sum) of every holder with history before ``as_of`` or a live purchase up to it.

    ``history`` is enriched history and ``live`` the valid live rows. Periods are
    conditions on history rows; only live purchases dated ``as_of`` count as today's.
    """
    columns = ["name", "date", "day_of_week", "amount"]
    rows = history.where(F.col("date") < F.lit(as_of)).select(*columns, F.lit(False).alias("is_live")) \
        .unionByName(live.where(F.col("date") <= F.lit(as_of)).select(*columns, F.lit(True).alias("is_live")))

    def total(condition: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("amount"))), F.lit(0)).cast(SUM).alias(name)
    today = F.col("is_live") & (F.col("date") == F.lit(as_of))
    return rows.groupBy("name").agg(total(today, "sum_today"), *[total(~F.col("is_live") & c, n) for n, c in periods.items()])


def series(sums: DataFrame, period: str, points: dict) -> DataFrame:
    """One row (name, period, total) for each point, given as period value -> column with its sum."""
    items = [F.struct(F.lit(value).alias(period), F.col(column).alias("total")) for value, column in points.items()]
    return sums.select("name", F.inline(F.array(*items)))


def anomalies(sums: DataFrame, earlier: list[str], factor: float = 3) -> DataFrame:
    """Holders whose spend today is above ``factor`` times the mean of ``earlier`` sums, judged on exact cents.

    The ratio is null where the mean is 0 or less."""
    total = sum((F.col(c) for c in earlier[1:]), F.col(earlier[0]))
    above = F.col("sum_today") * len(earlier) > F.lit(str(factor)).cast("decimal(10,4)") * total
    average = total.cast("double") / len(earlier)
    return sums.where((F.col("sum_today") > 0) & (above | (total <= 0))).select(
        "name", F.col("sum_today").cast("double").alias("sum_today"), average.alias("average"),
        F.when(total > 0, F.col("sum_today").cast("double") / average).alias("ratio"))
