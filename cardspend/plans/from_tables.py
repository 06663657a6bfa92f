"""Jobs over a folder of Parquet tables, one function per job.

Each function takes a SparkSession and the folder holding ``card_txn``,
``txn_lines``, ``txn_messages`` and ``holder_requests`` (one
``<name>.parquet`` each), runs the job over the whole tables and returns a
DataFrame with plain double amounts. Jobs that store tables write them in a
new folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardspend.operators import as_doubles
from cardspend.operators import categories as C
from cardspend.operators import copies as CP
from cardspend.operators import enrich as E
from cardspend.operators import forecast as FC
from cardspend.operators import holder_sums as HS
from cardspend.operators import issuer as I
from cardspend.operators import live as L
from cardspend.operators import names as N
from cardspend.operators import pages as P
from cardspend.operators import quality as Q
from cardspend.operators import requests as RQ
from cardspend.operators import retention as RT
from cardspend.operators import segments as SG
from cardspend.operators import series as SR
from cardspend.operators import statements as ST
from cardspend.operators import summaries as A
from cardspend.plans import batch as B
from cardspend.plans import reports as R
from cardspend.plans.inputs import (Summaries, history_records, live_messages, load_history,
                                    load_log)
from cardspend.session import open_folders, scratch_folder
from cardspend.sources import history as H
from cardspend.sources import messages as M
from cardspend.sources import store
from cardspend.sources.tables import read_table

# The day the tables' live messages and requests belong to; jobs take it as
# a parameter and use this when none is given.
AS_OF = dt.date(2016, 6, 15)
CATEGORY = "groceries"


def _history_before(spark, root, as_of):
    return load_history(spark, root, before=as_of)


def _sums(spark, root, as_of, periods):
    """Today's spend and the sums of some periods of every known holder, from one pass over each table."""
    live = L.live_rows(M.parse_messages(live_messages(spark, root)))
    return HS.holder_sums(_history_before(spark, root, as_of), live, as_of, periods)


def _month_to_date(spark, root, as_of):
    month = {"before": HS.between(as_of.replace(day=1), as_of)}
    return _sums(spark, root, as_of, month).select(
        "name", "sum_today", (F.col("before") + F.col("sum_today")).cast(HS.SUM).alias("sum_this_month"))


# -- parsing and validation ---------------------------------------------------

def parse_history_lines(spark: SparkSession, root: str) -> DataFrame:
    return H.parse_lines(H.read_lines(spark, root))


def parse_messages(spark: SparkSession, root: str) -> DataFrame:
    return M.parse_messages(live_messages(spark, root)).drop("timestamp")


def enrich_transactions(spark: SparkSession, root: str) -> DataFrame:
    return as_doubles(load_history(spark, root, on_invalid="drop"))


def quarantine_invalid_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Check every history row, archived line and live message once and store them under ``out``.

    Valid ones lie typed in ``outcome=valid``, rejected ones beside them in ``outcome=quarantine``
    with their text and the reason. Returns the rejected."""
    folder = out or scratch_folder(spark, "checked")
    records = history_records(spark, root).unionByName(E.message_records(live_messages(spark, root)))
    outcome = F.when(F.col("reason").isNotNull(), "quarantine").otherwise("valid").alias("outcome")
    checked = E.checked(records, outcome)
    with open_folders(spark, 2):
        checked.write.partitionBy("outcome").parquet(folder)
    return spark.read.schema(checked.schema).parquet(folder).where("outcome = 'quarantine'").select(*E.QUARANTINE_COLUMNS)


def broker_time_fields(spark: SparkSession, root: str) -> DataFrame:
    return M.broker_time_fields(M.read_messages(spark, root))


def read_archive_range(spark: SparkSession, root: str, start: dt.date = dt.date(2016, 6, 1),
                       end: dt.date = dt.date(2016, 6, 14)) -> DataFrame:
    return H.read_archive_range(H.read_lines(spark, root), start, end)


def round_amounts(spark: SparkSession, root: str) -> DataFrame:
    return as_doubles(A.round_amounts(H.read_card_txn(spark, root)))


def weekday_names(spark: SparkSession, root: str) -> DataFrame:
    return A.weekday_names(H.read_card_txn(spark, root))


def calendar_fields(spark: SparkSession, root: str) -> DataFrame:
    return A.calendar_fields(load_history(spark, root))


# -- summaries ------------------------------------------------------------------

def daily_summary(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return as_doubles(A.daily_summary(_history_before(spark, root, as_of)))


def day_of_week_summary(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return as_doubles(A.day_of_week_summary(_history_before(spark, root, as_of)))


def monthly_summary(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return as_doubles(A.monthly_summary(_history_before(spark, root, as_of)))


def monthly_summary_all_users(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return as_doubles(A.monthly_summary_all_users(_history_before(spark, root, as_of)))


def user_category_summary(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return as_doubles(A.user_category_summary(_history_before(spark, root, as_of)))


def category_summary_all_users(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return as_doubles(A.category_summary_all_users(_history_before(spark, root, as_of)))


def quarter_categories(spark: SparkSession, root: str) -> DataFrame:
    return A.quarter_categories(load_history(spark, root))


def quarterly_category_percentile(spark: SparkSession, root: str) -> DataFrame:
    return A.quarterly_category_percentile(load_history(spark, root))


def quarterly_category_percentile_exact(spark: SparkSession, root: str) -> DataFrame:
    return A.quarterly_category_percentile(load_history(spark, root), exact=True)


def _quarter_range(quarter: str) -> tuple[dt.date | None, dt.date | None]:
    """First day of a ``yyyy-Qn`` quarter and of the next one (None, None if malformed)."""
    try:
        year, q = int(quarter[:4]), int(quarter[6:])
    except ValueError:
        return None, None
    if quarter[4:6] != "-Q" or not 1 <= q <= 4:
        return None, None
    start = dt.date(year, 3 * q - 2, 1)
    return start, (dt.date(year + 1, 1, 1) if q == 4 else dt.date(year, 3 * q + 1, 1))


def category_quarter_slice(spark: SparkSession, root: str, quarter: str = "2016-Q2",
                           category: str = CATEGORY) -> DataFrame:
    start, end = _quarter_range(quarter)
    history = load_history(spark, root, before=end, since=start)
    return as_doubles(A.category_quarter_slice(history, quarter, category))


def summary_lookup(spark: SparkSession, root: str, as_of: dt.date = AS_OF, days: int = 7, parts: int = 16,
                   out: str | None = None) -> DataFrame:
    """Daily rows of the requested holders, read from a stored summary split into ``parts`` by holder.

    Only the months of the look-back are stored; they are all that a lookup opens."""
    start = as_of - dt.timedelta(days=days)
    folder = out or scratch_folder(spark, "daily-summary")
    daily = A.daily_summary(load_history(spark, root, before=as_of, since=start.replace(day=1)))
    store.publish(spark, folder, {"daily_summary": store.stage_summary(daily, "daily_summary", folder, parts)}, as_of, parts=parts)
    names = read_table(spark, root, "holder_requests").select(F.col("name_entered").alias("name"))
    return as_doubles(store.lookup_stored(spark, "daily_summary", folder, names, start, as_of))


# -- live spend -------------------------------------------------------------------

def coalesce_same_second(spark: SparkSession, root: str) -> DataFrame:
    return as_doubles(load_log(spark, root))


def spend_today(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return as_doubles(_sums(spark, root, as_of, {}))


def month_to_date(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return as_doubles(_month_to_date(spark, root, as_of))


def budget_status(spark: SparkSession, root: str, as_of: dt.date = AS_OF, budget: float = 2000) -> DataFrame:
    return as_doubles(L.budget_status(_month_to_date(spark, root, as_of), budget))


def budget_alerts(spark: SparkSession, root: str, as_of: dt.date = AS_OF, budget: float = 2000) -> DataFrame:
    return as_doubles(L.budget_alerts(_month_to_date(spark, root, as_of), budget))


def spend_at_request(spark: SparkSession, root: str, as_of: dt.date = AS_OF, budget: float = 2000,
                     summaries: str | None = None) -> DataFrame:
    """Each request's spend and budget status when it was made.

    ``summaries`` is a summary store at cutoff ``as_of``; without one, the month's summary is stored first."""
    if summaries is None:
        summaries = scratch_folder(spark, "month-summary")
        monthly = A.monthly_summary(_month_history(spark, root, as_of))
        store.publish(spark, summaries, {"monthly_summary": store.stage_summary(monthly, "monthly_summary", summaries)}, as_of)
    store.check_cutoff(spark, summaries, as_of)
    monthly = store.read_summary(spark, "monthly_summary", summaries, periods=[f"{as_of:%Y-%m}"])
    parsed = M.parse_messages(live_messages(spark, root))
    purchases = B.materialize(spark, L.live_rows(parsed, "timestamp").select("name", "date", "timestamp", "amount"), "purchases")
    return as_doubles(RQ.spend_at_request(read_table(spark, root, "holder_requests"), purchases, monthly, as_of, budget))


def late_message_report(spark: SparkSession, root: str) -> DataFrame:
    return Q.late_message_report(M.parse_messages(live_messages(spark, root)))


def archive_lateness(spark: SparkSession, root: str) -> DataFrame:
    return Q.archive_lateness(H.parse_lines(H.read_lines(spark, root)))


# -- series -------------------------------------------------------------------------

def daily_series(spark: SparkSession, root: str, as_of: dt.date = AS_OF, days: int = 7) -> DataFrame:
    *earlier, today = SR.daily_points(as_of, days)
    sums = _sums(spark, root, as_of, {f"p{i}": F.col("date") == F.lit(d) for i, d in enumerate(earlier)})
    return as_doubles(HS.series(sums, "date", {d: f"p{i}" for i, d in enumerate(earlier)} | {today: "sum_today"}))


def monthly_series(spark: SparkSession, root: str, as_of: dt.date = AS_OF, months: int = 3) -> DataFrame:
    points = SR.monthly_points(as_of, months)
    first = [dt.date.fromisoformat(f"{m}-01") for m in points] + [as_of]
    sums = _sums(spark, root, as_of, {f"p{i}": HS.between(first[i], first[i + 1]) for i in range(months + 1)})
    sums = sums.withColumn(f"p{months}", (F.col(f"p{months}") + F.col("sum_today")).cast(HS.SUM))
    return as_doubles(HS.series(sums, "month", {m: f"p{i}" for i, m in enumerate(points)}))


def _weekday_sums(spark, root, as_of, weeks):
    """Sums of the same weekday in earlier weeks, of rows filed under that weekday, with their dates."""
    earlier = SR.weekday_points(as_of, weeks)[:-1]
    filed = F.col("day_of_week") == as_of.isoweekday()
    names = [f"p{i}" for i in range(weeks)]
    return _sums(spark, root, as_of, {n: filed & (F.col("date") == F.lit(d)) for n, d in zip(names, earlier)}), dict(zip(earlier, names))


def weekday_series(spark: SparkSession, root: str, as_of: dt.date = AS_OF, weeks: int = 5) -> DataFrame:
    sums, earlier = _weekday_sums(spark, root, as_of, weeks)
    return as_doubles(HS.series(sums, "date", earlier | {as_of: "sum_today"}))


def holder_anomalies(spark: SparkSession, root: str, as_of: dt.date = AS_OF, factor: float = 3, weeks: int = 5) -> DataFrame:
    """Holders whose spend today is far above their mean for the weekday."""
    sums, earlier = _weekday_sums(spark, root, as_of, weeks)
    return HS.anomalies(sums, list(earlier.values()), factor)


# -- holders ------------------------------------------------------------------------------

def month_end_forecast(spark: SparkSession, root: str, as_of: dt.date = dt.date(2016, 5, 15), budget: float = 2000) -> DataFrame:
    """What each holder will have spent by month end, forecast at ``as_of``."""
    observed = FC.observed_months(_history_before(spark, root, as_of), as_of)
    return FC.month_end_forecast(B.materialize(spark, observed, "observed-months"), as_of, budget)


def holder_segments(spark: SparkSession, root: str, as_of: dt.date = AS_OF, k: int = 5, out: str | None = None) -> DataFrame:
    """Segment of each holder; the segments' sizes and mean shares are written to ``<out>/segments``."""
    spend = B.materialize(spark, SG.category_spend(_history_before(spark, root, as_of)), "category-spend")
    found = SG.segment(B.materialize(spark, SG.category_shares(spend), "shares"), k)
    SG.segment_means(found).write.parquet(f"{out or scratch_folder(spark, 'holder-segments')}/segments")
    return found.select("name", "segment")


def resolve_holder_names(spark: SparkSession, root: str) -> DataFrame:
    """The holder that each spelling of a name means."""
    messages = M.parse_messages(live_messages(spark, root)).where("is_valid")
    bought = load_history(spark, root).select("name").unionByName(messages.select("name"))
    asked = read_table(spark, root, "holder_requests").select("name_entered", F.lit(0).cast("long"))
    return N.resolve_names(bought.select(F.col("name").alias("spelling"), F.lit(1).cast("long").alias("purchases")).union(asked))


def overstated_spend(spark: SparkSession, root: str) -> DataFrame:
    """How much repeated records add to each holder's months."""
    return as_doubles(CP.overstated_spend(history_records(spark, root).unionByName(E.message_records(live_messages(spark, root)))))


# -- categories ------------------------------------------------------------------------

def _month_history(spark, root, as_of):
    """History of ``as_of``'s month before ``as_of``: all that the category
    breakdown of that month reads."""
    return load_history(spark, root, before=as_of, since=as_of.replace(day=1))


def _user_category_and_log(spark, root, as_of):
    return A.user_category_summary(_month_history(spark, root, as_of)), load_log(spark, root)


def updated_categories(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return as_doubles(C.updated_categories(*_user_category_and_log(spark, root, as_of), as_of))


def new_categories_today(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return as_doubles(C.new_categories_today(*_user_category_and_log(spark, root, as_of), as_of))


def category_month_to_date(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return as_doubles(C.category_month_to_date(*_user_category_and_log(spark, root, as_of), as_of))


def rank_categories(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    mtd = C.category_month_to_date(*_user_category_and_log(spark, root, as_of), as_of)
    return as_doubles(C.rank_categories(mtd))


def top_categories(spark: SparkSession, root: str, as_of: dt.date = AS_OF, k: int = 5) -> DataFrame:
    mtd = C.category_month_to_date(*_user_category_and_log(spark, root, as_of), as_of)
    return as_doubles(C.top_categories(C.rank_categories(mtd), k))


def category_share(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    mtd = C.category_month_to_date(*_user_category_and_log(spark, root, as_of), as_of)
    return as_doubles(C.category_share(mtd))


def category_average_per_buyer(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    cat_all = A.category_summary_all_users(_history_before(spark, root, as_of))
    return C.category_average_per_buyer(cat_all)


def top_categories_vs_peers(spark: SparkSession, root: str, as_of: dt.date = AS_OF, k: int = 5) -> DataFrame:
    user_cat = B.materialize(spark, A.user_category_summary(_month_history(spark, root, as_of)), "user-categories")
    mtd = C.category_month_to_date(user_cat, load_log(spark, root), as_of)
    top = C.top_categories(C.rank_categories(mtd), k)
    avg = C.category_average_per_buyer(A.category_all_from_user(user_cat))
    return as_doubles(C.top_categories_vs_peers(top, avg, as_of))


# -- issuer views -------------------------------------------------------------------------

def _all_users(spark, root, as_of):
    return A.monthly_summary_all_users(_history_before(spark, root, as_of))


def monthly_total_series(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return as_doubles(I.monthly_total_series(_all_users(spark, root, as_of)))


def monthly_average_per_user(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return as_doubles(I.monthly_average_per_user(_all_users(spark, root, as_of)))


def percentile_series(spark: SparkSession, root: str, category: str = CATEGORY) -> DataFrame:
    pct = A.quarterly_category_percentile(load_history(spark, root))
    return I.percentile_series(pct, category)


def category_median_trend(spark: SparkSession, root: str) -> DataFrame:
    return I.category_median_trend(A.quarterly_category_percentile(load_history(spark, root), exact=True))


def refresh_readiness(spark: SparkSession, root: str, quiet_hours: int = 24) -> DataFrame:
    return Q.refresh_readiness(Q.archive_lateness(H.parse_lines(H.read_lines(spark, root))), quiet_hours)


# -- reports --------------------------------------------------------------------------------

def _page_sums(spark, root, as_of):
    """All holders' sums for their pages and the peers' averages, stored: one pass over history and messages,
    and a row for each holder and category."""
    rows = R.history_rows(_history_before(spark, root, as_of), load_log(spark, root), as_of)
    sums = B.materialize(spark, P.page_sums(rows, as_of), "page-sums")
    return sums, B.materialize(spark, P.peer_averages(sums), "peer-averages")


def holder_report(spark: SparkSession, root: str, as_of: dt.date = AS_OF, summaries: str | None = None) -> DataFrame:
    """The page of each request's holder, from the summaries stored in ``summaries`` at cutoff ``as_of`` if given."""
    requests = read_table(spark, root, "holder_requests")
    if summaries is not None:
        return R.holder_report(requests, Summaries.read(spark, summaries, as_of), load_log(spark, root), as_of)
    return R.report_from_sums(requests, *_page_sums(spark, root, as_of), as_of)


def holder_report_all(spark: SparkSession, root: str, as_of: dt.date = AS_OF, summaries: str | None = None) -> DataFrame:
    """The page of every known holder, from the summaries stored in ``summaries`` at cutoff ``as_of`` if given."""
    if summaries is not None:
        return R.holder_report_all(Summaries.read(spark, summaries, as_of), load_log(spark, root), as_of)
    return P.pages(*_page_sums(spark, root, as_of), as_of)


def issuer_report(spark: SparkSession, root: str, as_of: dt.date = AS_OF, category: str | None = CATEGORY,
                  summaries: str | None = None) -> DataFrame:
    """The issuer page, from the two summaries it reads.

    ``summaries`` is a summary store at cutoff ``as_of``; without one, both are stored first, from one parse of history."""
    if summaries is None:
        summaries = scratch_folder(spark, "issuer-summaries")
        history = B.materialize(spark, _history_before(spark, root, as_of).select(
            "name", "month", "quarter", "trans_type", "amount"), "issuer-history")
        made = {"monthly_summary_all_users": A.monthly_summary_all_users(history),
                "quarterly_category_percentile": A.quarterly_category_percentile(history)}
        store.publish(spark, summaries, {t: store.stage_summary(df, t, summaries) for t, df in made.items()}, as_of)
    store.check_cutoff(spark, summaries, as_of)
    return R.issuer_report(store.read_summary(spark, "monthly_summary_all_users", summaries),
                           store.read_summary(spark, "quarterly_category_percentile", summaries), category)


def statement_corrections(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return as_doubles(ST.statement_corrections(history_records(spark, root, before=as_of.replace(day=1)), as_of))


def holder_retention(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return as_doubles(RT.holder_retention(load_history(spark, root, before=as_of.replace(day=1)), as_of))


# -- batch jobs and checks --------------------------------------------------------------------

def build_summaries(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                    out: str | None = None) -> DataFrame:
    """Validate history, store the seven summaries and the quarantine under
    ``out`` (a new folder by default) and return the manifest."""
    folder = out or scratch_folder(spark, "summaries")
    return B.build_from_records(spark, history_records(spark, root), folder, as_of)


def history_since(spark: SparkSession, root: str):
    """History reader for refreshes: prunes the history table by its date text.

    Archived lines are read whole, since a line may land long before or after its event day."""
    def read(day: dt.date) -> DataFrame:
        card = H.read_card_txn(spark, root).where(F.col("date") >= f"{day:%Y-%m-%d}")
        lines = H.read_lines(spark, root)
        return E.enrich(E.card_txn_records(card).unionByName(E.line_records(lines)), "drop") \
            .where(F.col("date") >= F.lit(day))
    return read


def export_transactions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    from cardspend.sources import export
    folder = out or scratch_folder(spark, "export")
    export.export_transactions(load_history(spark, root), folder)
    return spark.read.text(folder)


def publish_transactions(spark: SparkSession, root: str, day: dt.date = dt.date(2016, 6, 14),
                         out: str | None = None) -> DataFrame:
    from cardspend.sources import export
    folder = out or scratch_folder(spark, "publish")
    export.publish_transactions(load_history(spark, root), day, export.FileTopic(folder))
    return export.FileTopic(folder).read(spark).select("key", "value")


def summary_reconciliation(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Check the stored summaries, the live log and the reports against the
    validated input: history is parsed once and stored, the summaries are
    built from it, and every checked sum reads a stored table."""
    stored = B.materialize_all(spark, {"reconcile-history": load_history(spark, root, before=as_of).select(*A.INPUT_COLUMNS),
                                       "reconcile-log": load_log(spark, root)})
    history, log = stored["reconcile-history"], stored["reconcile-log"]
    folder = scratch_folder(spark, "reconcile-summaries")
    B.build_summaries(spark, history, folder, as_of, stored_input=True)
    s = Summaries.read(spark, folder)
    today = L.spend_today(log, as_of, L.known_holders(s.monthly, log, as_of))
    mtd = L.month_to_date(s.monthly, today, as_of)
    cat = C.category_month_to_date(s.user_category, log, as_of)
    valid = L.live_rows(M.parse_messages(live_messages(spark, root))).where(F.col("date") == F.lit(as_of))

    def total(df, col="total_transaction"):
        return df.agg(F.sum(col).alias("v"))
    values = {
        "history": total(history, "amount"), "daily": total(s.daily), "day_of_week": total(s.day_of_week),
        "monthly": total(s.monthly), "monthly_all_users": total(s.monthly_all),
        "user_category": total(s.user_category), "category_all_users": total(s.category_all),
        "log": total(valid, "amount"), "spend_today": total(today, "sum_today"),
        "month_to_date": total(mtd, "sum_this_month"), "category_month_to_date": total(cat),
    }
    pairs = [("history", "history")] + [(c, "history") for c in (
        "daily", "day_of_week", "monthly", "monthly_all_users", "user_category", "category_all_users")] + [
        ("log", "log"), ("spend_today", "log"), ("month_to_date", "month_to_date"),
        ("category_month_to_date", "month_to_date")]
    return Q.reconcile(values, pairs)
