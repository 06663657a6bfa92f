"""The seven history summaries and the small history views around them.

Each summary is one grouped aggregate; Spark's partial (map-side)
aggregation collapses a very active holder or category to one row per task
before the shuffle. Where a summary is a rollup of a finer one, a
``*_from_*`` variant derives it from the finer summary instead of scanning
history again; sums of cents are exact, so both give identical rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardspend.functions.amounts import cents
from cardspend.functions.calendar import month_label, weekday_name

# What the seven summaries read of history.
INPUT_COLUMNS = ["name", "date", "month", "quarter", "day_of_week", "trans_type", "amount"]

PERCENTILES = (0.25, 0.5, 0.75, 0.9)
PERCENTILE_COLUMNS = ("twenty_fifth", "fiftieth", "seventy_fifth", "ninetieth")


def _total_and_max(amount: str = "amount"):
    return [F.sum(amount).alias("total_transaction"), F.max(amount).alias("maximum_transaction")]


def daily_summary(history: DataFrame) -> DataFrame:
    """Total and largest single purchase per holder and day."""
    return history.groupBy("name", "date").agg(*_total_and_max())


def day_of_week_summary(history: DataFrame) -> DataFrame:
    """Total and largest purchase per holder, weekday as carried by the rows, and date."""
    return history.groupBy("name", "day_of_week", "date").agg(*_total_and_max())


def daily_from_weekday(day_of_week: DataFrame) -> DataFrame:
    """``daily_summary`` as a rollup of ``day_of_week_summary``."""
    return day_of_week.groupBy("name", "date").agg(
        F.sum("total_transaction").cast("decimal(28,2)").alias("total_transaction"),
        F.max("maximum_transaction").alias("maximum_transaction"))


def monthly_summary(history: DataFrame) -> DataFrame:
    """Total and largest single purchase per holder and calendar month."""
    return history.groupBy("name", "month").agg(*_total_and_max())


def monthly_from_daily(daily: DataFrame) -> DataFrame:
    """``monthly_summary`` as a rollup of ``daily_summary``."""
    return daily.groupBy("name", month_label("date").alias("month")).agg(
        F.sum("total_transaction").cast("decimal(28,2)").alias("total_transaction"),
        F.max("maximum_transaction").alias("maximum_transaction"))


def monthly_summary_all_users(history: DataFrame) -> DataFrame:
    """Issuer-wide monthly total, largest purchase and exact distinct holders."""
    return history.groupBy("month").agg(*_total_and_max(),
                                        F.count_distinct("name").alias("distinct_users"))


def all_users_from_monthly(monthly: DataFrame) -> DataFrame:
    """``monthly_summary_all_users`` from ``monthly_summary``: it has one row per
    (holder, month), so counting its rows counts distinct holders exactly."""
    return monthly.groupBy("month").agg(
        F.sum("total_transaction").cast("decimal(28,2)").alias("total_transaction"),
        F.max("maximum_transaction").alias("maximum_transaction"),
        F.count(F.lit(1)).alias("distinct_users"))


def user_category_summary(history: DataFrame) -> DataFrame:
    """Monthly spend per holder and category."""
    return history.groupBy("name", "trans_type", "month").agg(
        F.sum("amount").alias("total_transaction"))


def category_summary_all_users(history: DataFrame) -> DataFrame:
    """Monthly spend and exact distinct buyers per category."""
    return history.groupBy("month", "trans_type").agg(
        F.sum("amount").alias("total_transaction"),
        F.count_distinct("name").alias("distinct_users"))


def category_all_from_user(user_category: DataFrame) -> DataFrame:
    """``category_summary_all_users`` from ``user_category_summary`` (one row per
    holder, category and month, so its row count is the distinct buyers)."""
    return user_category.groupBy("month", "trans_type").agg(
        F.sum("total_transaction").cast("decimal(28,2)").alias("total_transaction"),
        F.count(F.lit(1)).alias("distinct_users"))


def quarter_categories(history: DataFrame) -> DataFrame:
    """The (quarter, category) pairs that occur in history."""
    return history.select("quarter", "trans_type").distinct()


def quarterly_category_percentile(history: DataFrame, exact: bool = False,
                                  accuracy: int = 10000) -> DataFrame:
    """25th, 50th, 75th and 90th percentiles of single purchase amounts per
    category and calendar quarter, all groups in one grouped aggregate.

    By default a mergeable quantile sketch (``percentile_approx``), whose
    rank error is about 1/accuracy of the group size. ``exact=True`` gives
    interpolated percentiles at position p(n - 1); its buffer holds one count
    per distinct cent value of a group.
    """
    value = F.col("amount").cast("double")
    if exact:
        agg = F.percentile(value, list(PERCENTILES))
    else:
        agg = F.percentile_approx(value, list(PERCENTILES), accuracy)
    out = history.groupBy(F.col("trans_type").alias("category"), "quarter").agg(agg.alias("p"))

    def value_of(i):
        v = F.col("p")[i].cast("double")
        # cents interpolated at a multiple of 0.05 have at most four decimals;
        # rounding there removes floating-point noise and nothing else
        return F.round(v, 4) if exact else v
    return out.select("category", "quarter", *[value_of(i).alias(n) for i, n in enumerate(PERCENTILE_COLUMNS)])


def category_quarter_slice(history: DataFrame, quarter: str, category: str) -> DataFrame:
    """Every purchase amount of one category in one quarter, repeats kept."""
    return history.where((F.col("quarter") == quarter) & (F.col("trans_type") == category)).select("amount")


def calendar_fields(history: DataFrame) -> DataFrame:
    """Month and quarter label of each distinct history date."""
    return history.select("date", "month", "quarter").distinct()


def round_amounts(card_txn: DataFrame) -> DataFrame:
    """Each distinct raw amount of the history table beside its cent value."""
    raw = card_txn.select(F.col("amount").alias("raw_amount")).where(F.col("raw_amount").isNotNull()).distinct()
    return raw.select("raw_amount", cents("raw_amount").alias("amount"))


def weekday_names(card_txn: DataFrame) -> DataFrame:
    """Each raw weekday value (null included) with its display name and row count."""
    return (card_txn.groupBy("day_of_week").agg(F.count(F.lit(1)).alias("rows"))
            .select("day_of_week", weekday_name("day_of_week").alias("weekday_name"), "rows"))
