"""Holder-page requests answered as of the moment they were made."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardspend.functions.budget import budget_band
from cardspend.operators.common import month_of, zero_if_null

SUM = "decimal(28,2)"


def spend_at_request(requests: DataFrame, purchases: DataFrame, monthly: DataFrame, as_of: dt.date,
                     budget: float = 2000) -> DataFrame:
    """Spend today, month to date and budget status of each request with a name, from what had arrived by then.

    ``purchases`` are live rows with the ``timestamp`` at which the broker got
    them; ``monthly`` is the summary of history before ``as_of``. Requests and
    purchases of a name share one time line, along which amounts add up: within
    each minute first, then over the minutes before. So no request meets single
    purchases, and a busy holder's day is spread over many tasks. Both inputs
    are read twice and should be stored.
    """
    asked = requests.where(F.col("name_entered") != "").select(
        F.col("name_entered").alias("name"), F.col("requested_at").alias("at"), F.lit(1).alias("kind"),
        F.lit(0).cast("decimal(18,2)").alias("amount"), "request_id")
    today = purchases.where(F.col("date") == F.lit(as_of)).select(
        "name", F.col("timestamp").alias("at"), F.lit(0).alias("kind"), "amount", F.lit(None).cast("long").alias("request_id"))
    line = asked.unionByName(today).withColumn("minute", F.date_trunc("minute", "at"))
    # a purchase that arrives with the request counts, so purchases come first
    in_minute = Window.partitionBy("name", "minute").orderBy("at", "kind").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    within = line.withColumn("within", F.sum("amount").over(in_minute)).where(F.col("kind") == 1)
    earlier = Window.partitionBy("name").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = line.groupBy("name", "minute").agg(F.sum("amount").alias("total")) \
        .select("name", "minute", F.sum("total").over(earlier).alias("before"))
    month = monthly.where(F.col("month") == month_of(as_of)).select("name", F.col("total_transaction").alias("batch_month"))
    sums = within.join(minutes, ["name", "minute"]).join(month, "name", "left").withColumn(
        "sum_today", (F.col("within") + zero_if_null(F.col("before"))).cast(SUM))
    return sums.select("request_id", F.col("at").alias("requested_at"), "name", "sum_today",
                       (F.col("sum_today") + zero_if_null(F.col("batch_month"))).cast(SUM).alias("sum_this_month")) \
        .withColumn("status", budget_band("sum_this_month", budget))
