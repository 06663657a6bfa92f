"""The inputs a report needs, bundled: the seven summaries at a cutoff and the
live log. They can be computed from history or read from the store."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardspend.operators import enrich as E
from cardspend.operators import live as L
from cardspend.operators import summaries as A
from cardspend.sources import history as H
from cardspend.sources import messages as M
from cardspend.sources import store


@dataclass
class Summaries:
    daily: DataFrame
    day_of_week: DataFrame
    monthly: DataFrame
    monthly_all: DataFrame
    user_category: DataFrame
    category_all: DataFrame
    percentiles: DataFrame

    @classmethod
    def from_history(cls, history: DataFrame, cutoff: dt.date | None = None) -> "Summaries":
        """Summaries of history dated before ``cutoff`` (all history when None)."""
        h = history if cutoff is None else history.where(F.col("date") < F.lit(cutoff))
        return cls(daily=A.daily_summary(h), day_of_week=A.day_of_week_summary(h),
                   monthly=A.monthly_summary(h), monthly_all=A.monthly_summary_all_users(h),
                   user_category=A.user_category_summary(h),
                   category_all=A.category_summary_all_users(h),
                   percentiles=A.quarterly_category_percentile(h))

    @classmethod
    def read(cls, spark: SparkSession, root: str, as_of: dt.date | None = None) -> "Summaries":
        """Summaries stored by ``build_summaries`` under ``root``.

        With ``as_of``, the daily, weekday and category summaries are limited
        to the months a holder page for that day reads (the series' look-back
        and the current month), so the read prunes all other month folders.
        Summaries that cover history up to another day are refused.
        The monthly summary stays whole: its names are the known holders, and
        the monthly series' own month filter prunes it.
        """
        needed = {}
        if as_of is not None:
            store.check_cutoff(spark, root, as_of)
            needed = page_months(as_of)

        def r(table):
            return store.read_summary(spark, table, root, periods=needed.get(table))
        return cls(daily=r("daily_summary"), day_of_week=r("day_of_week_summary"),
                   monthly=r("monthly_summary"), monthly_all=r("monthly_summary_all_users"),
                   user_category=r("user_category_summary"),
                   category_all=r("category_summary_all_users"),
                   percentiles=r("quarterly_category_percentile"))


def page_months(as_of: dt.date) -> dict[str, list[str]]:
    """Months of each per-holder summary that a holder page for ``as_of`` reads."""
    def months_between(first: dt.date, last: dt.date) -> list[str]:
        out, day = [], dt.date(first.year, first.month, 1)
        while day <= last:
            out.append(f"{day:%Y-%m}")
            day = dt.date(day.year + day.month // 12, day.month % 12 + 1, 1)
        return out
    current = [f"{as_of:%Y-%m}"]
    return {
        "daily_summary": months_between(as_of - dt.timedelta(days=7), as_of),
        "day_of_week_summary": months_between(as_of - dt.timedelta(days=35), as_of),
        "user_category_summary": current,
        "category_summary_all_users": current,
    }


def history_records(spark: SparkSession, root: str, before: dt.date | None = None,
                    since: dt.date | None = None) -> DataFrame:
    """Tagged records of the history table and the archived lines of a table folder.

    With ``before`` / ``since``, history-table rows are also bounded by their
    date text: a valid ``yyyy-MM-dd`` text sorts like its date, so the bound
    can be pushed into the Parquet scan and skip row groups, and it removes
    only rows that the date cut would remove anyway.
    """
    card = H.read_card_txn(spark, root)
    if before is not None:
        card = card.where(F.col("date") < before.isoformat())
    if since is not None:
        card = card.where(F.col("date") >= since.isoformat())
    return E.card_txn_records(card).unionByName(E.line_records(H.read_lines(spark, root)))


def load_history(spark: SparkSession, root: str, on_invalid: str = "drop",
                 before: dt.date | None = None, since: dt.date | None = None) -> DataFrame:
    """Enriched history (card_txn plus archived lines) of a table folder,
    optionally only rows dated in [since, before)."""
    history = E.enrich(history_records(spark, root, before, since), on_invalid)
    if before is not None:
        history = history.where(F.col("date") < F.lit(before))
    if since is not None:
        history = history.where(F.col("date") >= F.lit(since))
    return history


def live_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages of the live topic in a table folder, test traffic excluded."""
    return M.select_topics(M.read_messages(spark, root))


def load_log(spark: SparkSession, root: str) -> DataFrame:
    """The live log (valid messages merged per holder and second), as a batch."""
    return L.coalesce_same_second(L.live_rows(M.parse_messages(live_messages(spark, root))))
