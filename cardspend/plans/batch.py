"""The nightly summary build and the daily refresh.

``build_summaries`` materializes the validated history once, derives the
seven summaries from it (the rollups from each other, so history is
scanned three times, not seven), writes them keyed by period and records
the cutoff last. ``daily_refresh`` folds newly finished days into stored
summaries by rewriting only the months and quarters those days touch.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardspend.operators import enrich as E
from cardspend.operators import summaries as A
from cardspend.schema import SUMMARY_TABLES
from cardspend.session import scratch_folder
from cardspend.sources import store

MANIFEST = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType()),
    T.StructField("total_transaction", T.DoubleType()),
])


def materialize(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back, so
    later jobs reuse it and a lost executor does not recompute the whole lineage."""
    path = scratch_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_all(spark: SparkSession, frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """``materialize`` several independent DataFrames as concurrent jobs."""
    with ThreadPoolExecutor(max_workers=max(1, len(frames))) as pool:
        futures = {name: pool.submit(materialize, spark, df, name) for name, df in frames.items()}
        return {name: future.result() for name, future in futures.items()}




def summaries_of(history: DataFrame) -> dict[str, DataFrame]:
    """The seven summaries of (already cut) history; rollups derived from finer summaries."""
    dow = A.day_of_week_summary(history)
    daily = A.daily_from_weekday(dow)
    monthly = A.monthly_from_daily(daily)
    user_cat = A.user_category_summary(history)
    return {
        "day_of_week_summary": dow,
        "daily_summary": daily,
        "monthly_summary": monthly,
        "monthly_summary_all_users": A.all_users_from_monthly(monthly),
        "user_category_summary": user_cat,
        "category_summary_all_users": A.category_all_from_user(user_cat),
        "quarterly_category_percentile": A.quarterly_category_percentile(history),
    }


def _staged(spark: SparkSession, frames: dict[str, DataFrame], root: str, parts: int) -> dict[str, dict[str, str]]:
    """Write independent summaries as concurrent jobs; Spark schedules them side by side."""
    with ThreadPoolExecutor(max_workers=len(frames)) as pool:
        futures = {table: pool.submit(store.stage_summary, df, table, root, parts) for table, df in frames.items()}
        return {table: future.result() for table, future in futures.items()}


def _stage_all(spark: SparkSession, history: DataFrame, root: str, parts: int) -> dict[str, dict[str, str]]:
    """Write the summaries in waves: those read from history first, then each
    rollup from the summary it rolls up."""
    builds = {}

    def read(table):
        return store.read_staged(spark, table, root, builds[table]).select(*store.COLUMNS[table])
    builds |= _staged(spark, {
        "day_of_week_summary": A.day_of_week_summary(history), "user_category_summary": A.user_category_summary(history),
        "quarterly_category_percentile": A.quarterly_category_percentile(history)}, root, parts)
    builds |= _staged(spark, {
        "daily_summary": A.daily_from_weekday(read("day_of_week_summary")),
        "category_summary_all_users": A.category_all_from_user(read("user_category_summary"))}, root, parts)
    builds |= _staged(spark, {"monthly_summary": A.monthly_from_daily(read("daily_summary"))}, root, parts)
    builds |= _staged(spark, {"monthly_summary_all_users": A.all_users_from_monthly(read("monthly_summary"))}, root, parts)
    return builds


def manifest(spark: SparkSession, root: str) -> DataFrame:
    """Rows and total of each stored summary (no total for percentiles)."""
    parts = []
    for table in SUMMARY_TABLES:
        df = store.read_summary(spark, table, root)
        total = (F.sum("total_transaction").cast("double") if "total_transaction" in df.columns
                 else F.lit(None).cast("double"))
        parts.append(df.agg(F.lit(table).alias("table_name"),
                            F.count(F.lit(1)).alias("rows"), total.alias("total_transaction")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_summaries(spark: SparkSession, history: DataFrame, root: str, cutoff: dt.date,
                    quarantine: DataFrame | None = None, stored_input: bool = False, parts: int = 1) -> DataFrame:
    """Build and store the seven summaries of history dated before ``cutoff``.

    ``history`` is the enriched history; it is written once under the
    checkpoint folder and read back for the three passes, unless
    ``stored_input`` says it already is a stored table. When ``quarantine``
    is given its rows are written to ``<root>/quarantine`` beside the
    summaries. A build replaces the tables whole, in one step, so months that
    have gone from history go from them too. ``parts`` splits holders among
    files, for lookups. Returns the manifest of the stored tables.
    """
    cut = history.where(F.col("date") < F.lit(cutoff))
    if not stored_input:
        cut = materialize(spark, cut.select(*A.INPUT_COLUMNS), "history")
    if quarantine is not None:
        # one partition per cutoff; a rerun at the same cutoff replaces its own rows
        (quarantine.withColumn("cutoff", F.lit(cutoff)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("cutoff")
         .parquet(f"{root.rstrip('/')}/quarantine"))
    store.publish(spark, root, _stage_all(spark, cut, root, parts), cutoff, replace_all=True, parts=parts)
    return manifest(spark, root)


def build_from_records(spark: SparkSession, records: DataFrame, root: str, cutoff: dt.date) -> DataFrame:
    """The nightly job from tagged raw records (``enrich.card_txn_records`` /
    ``line_records``): check and type every record once, store the columns that
    summaries read (key and text only of rejected ones), write the quarantine
    from them, then build the summaries of the valid rows dated before ``cutoff``."""
    checked = materialize(spark, E.checked(records).select(*A.INPUT_COLUMNS, *E.QUARANTINE_COLUMNS), "checked-records")
    history = checked.where(F.col("reason").isNull()).select(*A.INPUT_COLUMNS)
    return build_summaries(spark, history, root, cutoff, E.quarantine(checked), stored_input=True)


def _quarter(day: dt.date) -> str:
    return f"{day.year}-Q{(day.month - 1) // 3 + 1}"


def rewrite_months(spark: SparkSession, history_since, root: str, months: list[dt.date], cutoff: dt.date,
                   notes: dict | None = None) -> None:
    """Recompute the months that hold the given days, and their quarters, from whole periods of history
    before ``cutoff``; publish them together with the new cutoff and ``notes``."""
    first = min(months)
    quarter_start = dt.date(first.year, 3 * ((first.month - 1) // 3) + 1, 1)
    hist = history_since(quarter_start).where(
        (F.col("date") >= F.lit(quarter_start)) & (F.col("date") < F.lit(cutoff)))
    hist = hist.where(F.col("quarter").isin(sorted({_quarter(m) for m in months})))
    hist = materialize(spark, hist.select(*A.INPUT_COLUMNS), "refresh-history")
    fresh = summaries_of(hist.where(F.col("month").isin(sorted({f"{m:%Y-%m}" for m in months}))))
    fresh["quarterly_category_percentile"] = A.quarterly_category_percentile(hist)
    store.publish(spark, root, _staged(spark, fresh, root, store.read_state(spark, root).parts), cutoff,
                  notes=notes)


def daily_refresh(spark: SparkSession, history_since, root: str, start: dt.date,
                  cutoff: dt.date) -> DataFrame:
    """Move stored summaries from cutoff ``start`` to ``cutoff``.

    ``history_since(day)`` returns enriched history containing at least every
    row dated on or after ``day`` (it may prune sources by arrival date).
    Only the months and quarters touched by days [start, cutoff) are
    recomputed, from whole periods, and replaced; the stored cutoff must equal
    ``start`` and advances with them. Running the same refresh again is refused
    by the cutoff check and changes nothing.
    """
    store.check_cutoff(spark, root, start)
    if cutoff <= start:
        raise ValueError("the new cutoff must be after the stored one")
    days = [start + dt.timedelta(days=i) for i in range((cutoff - start).days)]
    rewrite_months(spark, history_since, root, days, cutoff)
    return manifest(spark, root)
