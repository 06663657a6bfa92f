"""Holder pages from one grouping of everything a page reads.

History or stored summaries, today's log and the asked names become rows of one
shape. Grouped by holder and category, they give today's spend, the month so far
and every point of the three series at once, so no part of a page reads its input
again or is joined to another part.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardspend.functions.budget import DEFAULT_CUTS
from cardspend.operators import series as SR
from cardspend.operators.common import month_of
from cardspend.operators.holder_sums import SUM
from cardspend.operators.live import budget_status

_COLUMNS = {"trans_type": "string", "date": "date", "month": "string", "day_of_week": "int"}


def page_rows(df: DataFrame, kind: str, amount: str | None = "total_transaction") -> DataFrame:
    """Rows of the common shape. ``kind`` says which parts of a page they count for: ``history`` (all
    but today), ``daily``, ``weekday``, ``monthly``, ``category``, ``live`` or ``asked`` (names only)."""
    columns = [(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in _COLUMNS.items()]
    value = F.lit(None) if amount is None else F.col(amount)
    return df.select("name", *columns, value.cast(SUM).alias("amount"), F.lit(kind).alias("kind"))


def _points(as_of: dt.date) -> dict[str, dict]:
    """Columns of each series' earlier points, with their day or month."""
    series = {"daily": SR.daily_points(as_of), "monthly": SR.monthly_points(as_of), "weekday": SR.weekday_points(as_of)}
    return {name: {f"{name}_{i}": p for i, p in enumerate(points[:-1])} for name, points in series.items()}


def page_sums(rows: DataFrame, as_of: dt.date) -> DataFrame:
    """Per holder and category: today's spend, the month before today and each earlier point of the series.

    ``in_batch`` and ``in_month`` tell categories bought in this month before today, and up to today."""
    def of(kind: str):
        return F.col("kind").isin("history", kind)
    points = _points(as_of)
    today = (F.col("kind") == "live") & (F.col("date") == F.lit(as_of))
    before = of("category") & (F.col("month") == month_of(as_of))
    conditions = {"today": today, "before": before}
    conditions |= {c: of("daily") & (F.col("date") == F.lit(d)) for c, d in points["daily"].items()}
    conditions |= {c: of("monthly") & (F.col("month") == m) for c, m in points["monthly"].items()}
    same_weekday = of("weekday") & (F.col("day_of_week") == as_of.isoweekday())
    conditions |= {c: same_weekday & (F.col("date") == F.lit(d)) for c, d in points["weekday"].items()}
    return rows.groupBy("name", "trans_type").agg(
        *[F.coalesce(F.sum(F.when(cond, F.col("amount"))), F.lit(0)).cast(SUM).alias(c) for c, cond in conditions.items()],
        F.coalesce(F.bool_or(before), F.lit(False)).alias("in_batch"),
        F.coalesce(F.bool_or(before | today), F.lit(False)).alias("in_month"))


def peer_averages(sums: DataFrame) -> DataFrame:
    """Average spend per buyer of each category in this month before today, from the sums of all holders."""
    return sums.where("in_batch").groupBy("trans_type").agg(
        (F.sum("before").cast("double") / F.count("*")).alias("peer_average"))


def pages(sums: DataFrame, peers: DataFrame, as_of: dt.date, k: int = 5, budget: float = 2000,
          cuts: tuple[float, float] = DEFAULT_CUTS) -> DataFrame:
    """One page per holder of ``sums``: spend, budget status, series, and the ``k`` top categories beside their peers'."""
    holder = Window.partitionBy("name")
    order = holder.orderBy(F.col("in_month").desc(), F.col("total").desc(), F.col("trans_type").asc())
    ranked = sums.join(peers, "trans_type", "left") \
        .withColumn("total", (F.col("before") + F.col("today")).cast(SUM)) \
        .withColumn("rank", F.row_number().over(order)) \
        .withColumn("month_total", F.sum("total").over(holder))
    item = F.struct("rank", "trans_type", F.col("total").cast("double").alias("total_transaction"),
                    F.try_divide(F.col("total").cast("double"), F.col("month_total").cast("double")).alias("share"), "peer_average")
    points = _points(as_of)
    earlier = [c for series in points.values() for c in series]
    found = ranked.groupBy("name").agg(
        F.sum("today").cast(SUM).alias("sum_today"), F.sum("total").cast(SUM).alias("sum_this_month"),
        *[F.sum(c).alias(c) for c in earlier],
        F.sort_array(F.collect_list(F.when(F.col("in_month") & (F.col("rank") <= k), item))).alias("categories"))

    def series(name: str, period: str, current, last: str):
        every = {**points[name], last: current}
        return F.array(*[F.struct(F.lit(p).alias(period), F.col(c).cast("double").alias("total")) for c, p in every.items()]).alias(name)
    return budget_status(found, budget, cuts).select(
        "name", F.col("sum_today").cast("double").alias("sum_today"),
        F.col("sum_this_month").cast("double").alias("sum_this_month"), "status",
        series("daily", "date", as_of, "sum_today"), series("monthly", "month", month_of(as_of), "sum_this_month"),
        series("weekday", "date", as_of, "sum_today"), "categories")
