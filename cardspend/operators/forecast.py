"""Forecast of each holder's spend by month end.

A linear model predicts what a holder will still spend this month, from what it
has spent so far and in the months before. It is fitted to the last finished
months, in which every holder is observed at the same day of the month. The fit needs
only sums over all holders, a few dozen numbers, so Spark adds them up in
one aggregate and the driver solves a small system of equations.
"""

from __future__ import annotations

import calendar
import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardspend.functions.budget import budget_band

TRAINING_MONTHS = 6
FEATURES = ["so_far", "last_month", "last_quarter", "last_half_year"]


def _index(day) -> Column:
    return F.year(day) * 12 + F.month(day)


def observed_months(history: DataFrame, as_of: dt.date) -> DataFrame:
    """(name, month, so_far, rest, features of earlier months) of each holder and each month from the first training month on."""
    now = as_of.year * 12 + as_of.month
    day = F.dayofmonth("date")
    # months differ in length: the same share of the month has passed
    passed = day * calendar.monthrange(as_of.year, as_of.month)[1] < as_of.day * F.dayofmonth(F.last_day("date"))
    amount = F.col("amount").cast("double")
    spent = history.where(F.col("date") < F.lit(as_of)).groupBy("name", _index("date").alias("month")).agg(
        F.sum(F.when(passed | (_index("date") == now), amount).otherwise(0.0)).alias("so_far"), F.sum(amount).alias("total"))
    # months without purchases count too
    every = F.explode(F.sequence(F.lit(now - TRAINING_MONTHS), F.lit(now))).alias("month")
    spent = spent.unionByName(spent.select("name").distinct().select("name", every, F.lit(0.0).alias("so_far"), F.lit(0.0).alias("total"))) \
        .groupBy("name", "month").agg(F.sum("so_far").alias("so_far"), F.sum("total").alias("total"))

    def earlier(months: int) -> Column:
        window = Window.partitionBy("name").orderBy("month").rangeBetween(-months, -1)
        return F.coalesce(F.sum("total").over(window), F.lit(0.0)) / months
    return spent.select("name", "month", "so_far", (F.col("total") - F.col("so_far")).alias("rest"), earlier(1).alias("last_month"),
                        earlier(3).alias("last_quarter"), earlier(6).alias("last_half_year")).where(F.col("month") >= now - TRAINING_MONTHS)


def _fit(observed: DataFrame) -> np.ndarray:
    """Weights of the features by least squares, errors taken in proportion to a holder's usual spend."""
    usual = F.greatest(F.abs("so_far") + F.abs("last_half_year"), F.lit(1.0))
    columns = [F.col(c) for c in [*FEATURES, "rest"]]
    products = [F.coalesce(F.sum(a * b / usual), F.lit(0.0)) for a in columns for b in columns]
    sums = np.array(observed.agg(*products).first(), dtype=float).reshape(len(columns), -1)
    return np.linalg.lstsq(sums[:-1, :-1] + 1e-6 * np.eye(len(FEATURES)), sums[:-1, -1], rcond=None)[0]


def _scale(observed: DataFrame, rest: Column) -> float:
    """The factor for forecasts that gives the smallest absolute error in the training months.

    Few large purchases make the mean, which least squares finds, higher than what most holders spend."""
    factors = [i / 20 for i in range(8, 25)]
    errors = observed.agg(*[F.sum(F.abs(rest * f - F.col("rest"))) for f in factors]).first()
    return min(zip(errors, factors))[1] if errors[0] is not None else 1.0


def month_end_forecast(observed: DataFrame, as_of: dt.date, budget: float = 2000) -> DataFrame:
    """(name, sum_so_far, predicted_total, status) of every holder, from stored rows of ``observed_months``."""
    now = as_of.year * 12 + as_of.month
    finished = observed.where(F.col("month") < now)
    rest = F.greatest(sum((F.col(c) * float(w) for c, w in zip(FEATURES, _fit(finished))), F.lit(0.0)), F.lit(0.0))
    predicted = F.round(F.col("so_far") + rest * _scale(finished, rest), 2)
    return observed.where(F.col("month") == now).select(
        "name", F.round("so_far", 2).alias("sum_so_far"), predicted.alias("predicted_total"), budget_band(predicted, budget).alias("status"))
