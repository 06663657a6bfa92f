"""How many holders keep using their card after their first purchase."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardspend.operators.common import add_months


def _number(month: str) -> Column:
    """Months since year 0 of a ``yyyy-MM`` label."""
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")


def holder_retention(history: DataFrame, as_of: dt.date) -> DataFrame:
    """Holders by month of their first record, and those active and their spend in each later month.

    Every month up to the last that ended before ``as_of`` has a row, also one
    without activity. History is reduced to holders' months first, so that
    what is gathered per holder, and then per first month, is a row a month.
    """
    months = history.where(F.col("date") < F.lit(add_months(as_of, 0))).groupBy("name", "month").agg(F.sum("amount").alias("total"))
    holders = months.groupBy("name").agg(F.min("month").alias("first_month"), F.collect_list(F.struct("month", "total")).alias("months"))
    active = holders.select("first_month", F.inline("months")) \
        .groupBy("first_month", (_number("month") - _number("first_month")).alias("after")) \
        .agg(F.count("*").alias("active"), F.sum("total").cast("decimal(28,2)").alias("total"))
    by_month = active.groupBy("first_month").agg(F.map_from_entries(F.collect_list(
        F.struct("after", F.struct("active", "total")))).alias("found"))
    last = as_of.year * 12 + as_of.month - 1
    found, holders = F.try_element_at("found", F.col("months_after")), F.try_element_at("found", F.lit(0))["active"]
    return by_month.select("first_month", "found", F.explode(F.sequence(F.lit(0), last - _number("first_month"))).alias("months_after")).select(
        "first_month", "months_after", holders.alias("holders"),
        F.coalesce(found["active"], F.lit(0)).cast("long").alias("active"),
        (F.coalesce(found["active"], F.lit(0)) / holders).alias("retention"),
        F.coalesce(found["total"], F.lit(0).cast("decimal(28,2)")).alias("total_transaction"))
