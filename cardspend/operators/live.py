"""Today's live spend: the merged live log, holders, spend today, month to date
and budget status."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardspend.functions.amounts import cents
from cardspend.functions.budget import BANDS, DEFAULT_CUTS, budget_band
from cardspend.functions.calendar import event_time
from cardspend.functions.validity import parsed_date
from cardspend.operators.common import month_of, zero_if_null

LOG_KEYS = ["name", "date", "time"]


def live_rows(parsed: DataFrame, *others: str) -> DataFrame:
    """Valid parsed messages as typed rows with cent amounts and event time, and ``others`` of their columns."""
    d = parsed_date(F.col("date"))
    return parsed.where(F.col("is_valid")).select(
        "name", d.alias("date"), "time", "day_of_week", "trans_type",
        cents("amount").alias("amount"), event_time(d, F.col("time")).alias("event_ts"), *others)


def largest_purchase(amount: str = "amount") -> Column:
    """Orderable key whose minimum picks the largest amount, ties by category in
    byte order, then by weekday."""
    return F.struct((-F.col(amount)).alias("neg_amount"), F.col("trans_type"), F.col("day_of_week"))


def coalesce_same_second(rows: DataFrame) -> DataFrame:
    """Merge a holder's purchases in the same second into one log row.

    ``transaction`` is the sum of the cents; category and weekday come from
    the largest purchase (ties: category first in byte order).
    """
    merged = rows.groupBy(*LOG_KEYS).agg(F.sum("amount").alias("transaction"),
                                         F.min(largest_purchase()).alias("top"))
    return merged.select("name", "date", "time", F.col("top.day_of_week").alias("day_of_week"),
                         "transaction", F.col("top.trans_type").alias("trans_type"))


def known_holders(monthly: DataFrame, log: DataFrame, as_of: dt.date) -> DataFrame:
    """Every holder with history before ``as_of`` (the names of a summary built
    with that cutoff, usually the monthly one) or a log row on or before ``as_of``."""
    return (monthly.select("name")
            .unionByName(log.where(F.col("date") <= F.lit(as_of)).select("name"))
            .distinct())


def spend_today(log: DataFrame, as_of: dt.date, holders: DataFrame) -> DataFrame:
    """Each holder's log spend dated ``as_of``, 0 without any."""
    today = (log.where(F.col("date") == F.lit(as_of)).groupBy("name")
             .agg(F.sum("transaction").alias("sum_today")))
    return (holders.select("name").join(today, "name", "left")
            .select("name", zero_if_null(F.col("sum_today")).alias("sum_today")))


def month_to_date(monthly: DataFrame, today: DataFrame, as_of: dt.date) -> DataFrame:
    """Batch month total before ``as_of`` plus today's spend, per holder of ``today``.

    ``monthly`` must be built from history dated before ``as_of``.
    """
    batch = (monthly.where(F.col("month") == month_of(as_of))
             .select("name", F.col("total_transaction").alias("batch_month")))
    return (today.join(batch, "name", "left")
            .select("name", "sum_today",
                    (zero_if_null(F.col("batch_month")) + F.col("sum_today"))
                    .cast("decimal(28,2)").alias("sum_this_month")))


def budget_status(mtd: DataFrame, budget: float | Column = 2000,
                  cuts: tuple[float, float] = DEFAULT_CUTS) -> DataFrame:
    """Month-to-date rows with their budget band."""
    return mtd.withColumn("status", budget_band(F.col("sum_this_month"), budget, cuts))


def budget_alerts(mtd: DataFrame, budget: float | Column = 2000,
                  cuts: tuple[float, float] = DEFAULT_CUTS) -> DataFrame:
    """Holders whose budget band got worse because of today's live spend.

    Compares the band of the batch month total before today with the band
    of the month to date; one row per holder whose band moved up.
    """
    before = (F.col("sum_this_month") - F.col("sum_today")).cast("decimal(28,2)")
    banded = mtd.select("name", "sum_today", "sum_this_month",
                        budget_band(before, budget, cuts).alias("status_before"),
                        budget_band(F.col("sum_this_month"), budget, cuts).alias("status"))
    rank = F.create_map(*[x for i, b in enumerate(BANDS) for x in (F.lit(b), F.lit(i))])
    return banded.where(rank[F.col("status")] > rank[F.col("status_before")])
