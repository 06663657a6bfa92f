"""Holder pages and the issuer page, each as one plan over all holders.

A holder page holds today's spend, month to date, budget status, three
gap-filled series and the top categories against peers. It is computed for
a DataFrame of names at once. Each array of a page has a fixed, small length
(8, 4, 6 points, at most k categories), so no group grows with the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardspend.functions.budget import DEFAULT_CUTS
from cardspend.operators import categories as C
from cardspend.operators import issuer as I
from cardspend.operators import pages as P
from cardspend.operators.common import month_of
from cardspend.plans.inputs import Summaries


def _asked(requests: DataFrame) -> DataFrame:
    """Requests with a non-empty name, the name as entered."""
    return requests.where(F.col("name_entered").isNotNull() & (F.col("name_entered") != "")) \
        .select("request_id", F.col("name_entered").alias("name"))


def holder_pages(names: DataFrame | None, summaries: Summaries, log: DataFrame, as_of: dt.date,
                 k: int = 5, budget: float = 2000, cuts: tuple[float, float] = DEFAULT_CUTS) -> DataFrame:
    """One page per distinct name of ``names``; unknown names get zeros and no categories.

    With ``names=None`` the pages of every known holder are built: history before
    ``as_of`` or log up to it.
    """
    parts = {"daily": summaries.daily, "weekday": summaries.day_of_week, "monthly": summaries.monthly,
             "category": summaries.user_category}
    rows = P.page_rows(log.where(F.col("date") <= F.lit(as_of)), "live", "transaction")
    for kind, summary in parts.items():
        rows = rows.unionByName(P.page_rows(summary, kind))
    if names is not None:
        holders = names.select("name").where(F.col("name").isNotNull()).distinct()
        rows = rows.join(holders, "name", "left_semi").unionByName(P.page_rows(holders, "asked", None))
    peers = C.category_average_per_buyer(summaries.category_all).where(F.col("month") == month_of(as_of)) \
        .select("trans_type", F.col("average_per_buyer").alias("peer_average"))
    return P.pages(P.page_sums(rows, as_of), peers, as_of, k, budget, cuts)


def holder_report(requests: DataFrame, summaries: Summaries, log: DataFrame, as_of: dt.date,
                  k: int = 5, budget: float = 2000) -> DataFrame:
    """One page per request with a non-empty name, the name matched exactly."""
    asked = _asked(requests)
    pages = holder_pages(asked, summaries, log, as_of, k, budget)
    return asked.join(pages, "name").select("request_id", *pages.columns)


def holder_report_all(summaries: Summaries, log: DataFrame, as_of: dt.date,
                      k: int = 5, budget: float = 2000) -> DataFrame:
    """The page of every known holder: history before ``as_of`` or log up to it."""
    return holder_pages(None, summaries, log, as_of, k, budget)


def history_rows(history: DataFrame, log: DataFrame, as_of: dt.date) -> DataFrame:
    """What pages read when no summaries are stored: history before ``as_of`` and the log up to it."""
    return P.page_rows(history.where(F.col("date") < F.lit(as_of)), "history", "amount") \
        .unionByName(P.page_rows(log.where(F.col("date") <= F.lit(as_of)), "live", "transaction"))


def report_from_sums(requests: DataFrame, sums: DataFrame, peers: DataFrame, as_of: dt.date,
                     k: int = 5, budget: float = 2000) -> DataFrame:
    """``holder_report`` from the stored ``page_sums`` of all holders."""
    asked = _asked(requests)
    holders = asked.select("name").distinct()
    unknown = P.page_sums(P.page_rows(holders.join(sums, "name", "left_anti"), "asked", None), as_of)
    pages = P.pages(sums.join(holders, "name", "left_semi").unionByName(unknown), peers, as_of, k, budget)
    return asked.join(pages, "name").select("request_id", *pages.columns)


def issuer_report(monthly_all: DataFrame, percentiles: DataFrame, category: str | None = None) -> DataFrame:
    """One row: monthly totals, monthly averages per active holder and, when a
    category is given, its four percentile series.

    Inputs are ``monthly_summary_all_users`` and ``quarterly_category_percentile``.
    Both are small (one row per month, four per quarter), so they are stacked
    and gathered by a single global aggregate instead of joined.
    """
    months = I.monthly_average_per_user(monthly_all).select(
        F.lit("m").alias("kind"), "month", F.col("total_transaction").cast("double").alias("total"),
        F.col("average_per_user").alias("average"),
        F.lit(None).cast("string").alias("series"), F.lit(None).cast("string").alias("quarter"),
        F.lit(None).cast("double").alias("value"))
    stacked = months
    if category is not None:
        pct = I.percentile_series(percentiles, category).select(
            F.lit("p").alias("kind"), F.lit(None).cast("string").alias("month"),
            F.lit(None).cast("double").alias("total"), F.lit(None).cast("double").alias("average"),
            "series", "quarter", "value")
        stacked = stacked.unionByName(pct)
    is_m, is_p = F.col("kind") == "m", F.col("kind") == "p"
    out = stacked.groupBy().agg(
        F.sort_array(F.collect_list(F.when(is_m, F.struct("month", "total")))).alias("monthly_totals"),
        F.sort_array(F.collect_list(F.when(is_m, F.struct("month", "average")))).alias("monthly_averages"),
        F.sort_array(F.collect_list(F.when(is_p, F.struct("series", "quarter", "value")))).alias("percentiles"))
    return out
