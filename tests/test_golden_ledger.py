"""Small ledger with known answers: summaries, live spend, series, categories
and reports, including the boundary cases of the budget bands."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardspend.operators import as_doubles
from cardspend.operators import live as L
from cardspend.operators import series as SR
from cardspend.operators import summaries as A
from cardspend.plans import reports as R
from cardspend.plans.inputs import Summaries
from tests.ledger import AS_OF, HISTORY_ROWS, LIVE_ROWS, history_of, log_of


@pytest.fixture(scope="module")
def ledger(spark):
    history = history_of(spark, HISTORY_ROWS)
    log = log_of(spark, LIVE_ROWS)
    summaries = Summaries.from_history(history, AS_OF)
    holders = L.known_holders(summaries.monthly, log, AS_OF)
    today = L.spend_today(log, AS_OF, holders)
    mtd = L.month_to_date(summaries.monthly, today, AS_OF)
    return dict(history=history, log=log, s=summaries, today=today, mtd=mtd)


def test_daily_and_weekday_summaries(ledger):
    daily = as_doubles(ledger["s"].daily).collect()
    dow = as_doubles(ledger["s"].day_of_week).collect()
    assert len(daily) == 7 and len(dow) == 7
    u1 = [r for r in daily if r["name"] == "u1" and r["date"] == dt.date(2016, 6, 8)][0]
    assert (u1["total_transaction"], u1["maximum_transaction"]) == (920.0, 900.0)


def test_rollups_equal_direct_summaries(ledger):
    h = ledger["history"].where(F.col("date") < F.lit(AS_OF))
    daily = A.daily_from_weekday(A.day_of_week_summary(h))
    assert sorted(daily.collect()) == sorted(A.daily_summary(h).collect())
    monthly = A.monthly_from_daily(daily)
    assert sorted(monthly.collect()) == sorted(A.monthly_summary(h).collect())
    assert sorted(A.all_users_from_monthly(monthly).collect()) == sorted(A.monthly_summary_all_users(h).collect())
    uc = A.user_category_summary(h)
    assert sorted(A.category_all_from_user(uc).collect()) == sorted(A.category_summary_all_users(h).collect())


def test_percentiles_of_single_purchases(ledger):
    exact = A.quarterly_category_percentile(ledger["history"], exact=True)
    row = exact.where("category = 'grocery' AND quarter = '2016-Q2'").first()
    assert (row["twenty_fifth"], row["fiftieth"], row["seventy_fifth"]) == (17.5, 30.0, 42.5)
    assert row["ninetieth"] == pytest.approx(47.0)
    approx = A.quarterly_category_percentile(ledger["history"])
    row = approx.where("category = 'grocery' AND quarter = '2016-Q2'").first()
    assert list(row)[2:] == [10.0, 20.0, 40.0, 50.0]


def test_spend_today_month_to_date_and_bands(ledger):
    status = {r["name"]: r for r in as_doubles(L.budget_status(ledger["mtd"])).collect()}
    assert {n: r["sum_today"] for n, r in status.items()} == {"u1": 45.0, "u2": 0.0, "u3": 2000.0}
    assert {n: r["sum_this_month"] for n, r in status.items()} == {"u1": 1000.0, "u2": 1700.0, "u3": 2000.0}
    assert {n: r["status"] for n, r in status.items()} == {"u1": "on_track", "u2": "near_limit",
                                                          "u3": "over_budget"}


def _series(df, name, period):
    return [r["total"] for r in sorted(as_doubles(df).where(F.col("name") == name).collect(),
                                       key=lambda r: r[period])]


def test_series(ledger):
    s, today, mtd = ledger["s"], ledger["today"], ledger["mtd"]
    assert _series(SR.daily_series(s.daily, today, AS_OF), "u1", "date") == [920, 0, 0, 0, 0, 0, 25, 45]
    assert _series(SR.monthly_series(s.monthly, mtd, AS_OF), "u1", "month") == [100, 0, 40, 1000]
    weekday = SR.weekday_series(s.day_of_week, today, AS_OF)
    assert _series(weekday, "u1", "date") == [40, 0, 0, 10, 920, 45]
    assert _series(weekday, "u2", "date") == [0] * 6


def test_holder_pages_and_unknown_holder(spark, ledger):
    # made-up requests: known, unknown, empty and missing names, and a repeat
    requests = spark.createDataFrame(
        [(1, "u1"), (2, "nobody"), (3, ""), (4, None), (5, "u1")], "request_id long, name_entered string")
    report = {r["request_id"]: r for r in R.holder_report(requests, ledger["s"], ledger["log"], AS_OF).collect()}
    assert sorted(report) == [1, 2, 5]
    u1 = report[1]
    assert (u1["sum_today"], u1["sum_this_month"], u1["status"]) == (45.0, 1000.0, "on_track")
    assert [p["total"] for p in u1["daily"]] == [920, 0, 0, 0, 0, 0, 25, 45]
    assert [p["month"] for p in u1["monthly"]] == ["2016-03", "2016-04", "2016-05", "2016-06"]
    assert [p["total"] for p in u1["weekday"]] == [40, 0, 0, 10, 920, 45]
    assert [c["trans_type"] for c in u1["categories"]] == ["electronics", "grocery", "gift", "toy"]
    nobody = report[2]
    assert (nobody["sum_today"], nobody["sum_this_month"], nobody["status"]) == (0.0, 0.0, "well_under")
    assert [p["total"] for p in nobody["daily"]] == [0.0] * 8 and nobody["categories"] == []
    everyone = {r["name"]: r for r in R.holder_report_all(ledger["s"], ledger["log"], AS_OF).collect()}
    assert set(everyone) == {"u1", "u2", "u3"}
    assert everyone["u1"].asDict() == {k: v for k, v in u1.asDict().items() if k != "request_id"}


def test_issuer_report(ledger):
    s = ledger["s"]
    row = R.issuer_report(s.monthly_all, s.percentiles, "grocery").first()
    assert [(p["month"], p["total"]) for p in row["monthly_totals"]] == [
        ("2016-03", 100.0), ("2016-05", 40.0), ("2016-06", 2655.0)]
    assert [p["average"] for p in row["monthly_averages"]] == [100.0, 40.0, 1327.5]
    assert [(p["series"], p["quarter"]) for p in row["percentiles"]] == [
        ("25th", "2016-Q1"), ("25th", "2016-Q2"), ("50th", "2016-Q1"), ("50th", "2016-Q2"),
        ("75th", "2016-Q1"), ("75th", "2016-Q2"), ("90th", "2016-Q1"), ("90th", "2016-Q2")]
    assert R.issuer_report(s.monthly_all, s.percentiles).first()["percentiles"] == []


def test_budget_alerts(ledger):
    alerts = {r["name"]: (r["status_before"], r["status"]) for r in L.budget_alerts(ledger["mtd"]).collect()}
    assert alerts == {"u1": ("well_under", "on_track"), "u3": ("well_under", "over_budget")}
