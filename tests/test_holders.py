"""Jobs about holders: names, copies, anomalies, forecast and segments, on made-up rows; and scans per plan."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from cardspend.operators import enrich as E
from cardspend.operators import forecast, holder_sums, segments
from cardspend.operators.copies import overstated_spend
from cardspend.operators.names import resolve_names
from cardspend.plans import from_tables
from cardspend.schema import WIRE
from tests.ledger import history_of


def test_spellings_of_one_holder(spark):
    rows = [("José M", 5), ("JOSÉ  m", 5), (" josé m ", 1), ("Jose M", 9), ("", 0), ("nobody", 0), ("NOBODY", 0), (None, 3), ("José M", 1)]
    found = resolve_names(spark.createDataFrame(rows, "spelling string, purchases long")).collect()
    assert {r.spelling: (r.holder, r.purchases) for r in found} == {
        "José M": ("José M", 6), "JOSÉ  m": ("José M", 5), " josé m ": ("José M", 1), "Jose M": ("Jose M", 9),
        "": (None, 0), "nobody": (None, 0), "NOBODY": (None, 0)}


def test_copies_agree_in_all_fields_as_sent(spark):
    one = ("2016-06-01", 3, "09-00-00", "u1", "toy", 10.004)
    rows = [one, one, one, one[:5] + (10.003,), ("2016-06-02", 4, "09-00-00", "u1", "toy", -1.0), ("2016-07-02", 4, "09-00-00", "u1", "toy", 1.0),
            ("2016-06-02", 4, "09-00-00", None, "toy", 1.0), ("2016-06-02", 4, "09-00-00", None, "toy", 1.0)]
    records = E.card_txn_records(spark.createDataFrame(rows, WIRE))
    assert [tuple(map(str, r)) for r in overstated_spend(records).collect()] == [("u1", "2016-06", "39.00", "2", "20.00")]


def test_anomalies_need_more_than_the_factor(spark):
    rows = [("exact", 30.00, 50.00), ("above", 30.01, 50.00), ("none", 0.0, 0.0), ("new", 0.01, 0.0), ("refund", 1.0, -5.0)]
    sums = spark.createDataFrame(rows, "name string, sum_today double, p0 double").select(
        "name", *[F.col(c).cast("decimal(28,2)") for c in ("sum_today", "p0")], *[F.lit(0).cast("decimal(28,2)").alias(f"p{i}") for i in range(1, 5)])
    found = {r["name"]: (r.average, r.ratio) for r in holder_sums.anomalies(sums, [f"p{i}" for i in range(5)]).collect()}
    assert found == {"above": (10.0, pytest.approx(3.001)), "new": (0.0, None), "refund": (-1.0, None)}


def test_a_forecast_learns_that_most_is_spent_early(spark):
    # every holder spends a fixed sum on the 2nd of each month and a tenth of it on the 25th
    as_of = dt.date(2016, 5, 15)
    rows = [(f"{month}-{day}", 1, "09-00-00", f"u{i}", "toy", 100.0 * i / share) for i in range(1, 30)
            for month in ("2015-11", "2015-12", "2016-01", "2016-02", "2016-03", "2016-04", "2016-05") for day, share in (("02", 1), ("25", 10))]
    history = history_of(spark, rows)
    found, early = ({r["name"]: (r.sum_so_far, r.predicted_total, r.status) for r in forecast.month_end_forecast(
        forecast.observed_months(h, as_of).cache(), as_of).collect()} for h in (history, history.where(F.col("date") < F.lit(as_of))))
    assert found == early  # later rows have no influence
    for i in range(1, 30):
        assert found[f"u{i}"][0] == 100.0 * i and found[f"u{i}"][1] == pytest.approx(110.0 * i, rel=0.02)
    assert found["u9"][2] == "well_under" and found["u19"][2] == "over_budget"


def test_segments_follow_spending_habits(spark):
    rows = [("2016-05-02", 1, "09-00-00", f"u{i}", c, amount) for i in range(40)
            for c, amount in ((f"c{i % 4}", 90.0), (f"c{(i + i // 4) % 4}", 10.0), ("c9", -50.0))]
    shares = segments.category_shares(history_of(spark, rows), categories=2)
    assert all(len(r.shares) == 3 and sum(r.shares) == pytest.approx(1) for r in shares.collect())
    found = segments.segment(segments.category_shares(history_of(spark, rows)), k=4)
    groups = {}
    for r in found.collect():
        groups.setdefault(r.segment, set()).add(int(r["name"][1:]) % 4)
    assert sorted(map(sorted, groups.values())) == [[0], [1], [2], [3]]
    means = segments.segment_means(found).collect()
    assert [r.holders for r in means] == [10] * 4 and all(sum(r.mean_shares) == pytest.approx(1) for r in means)


@pytest.mark.parametrize("job", ["spend_today", "month_to_date", "budget_status", "budget_alerts", "daily_series", "monthly_series",
                                 "weekday_series", "holder_anomalies"])
def test_each_table_is_scanned_once(spark, data_root, job):
    plan = getattr(from_tables, job)(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    for table in ("card_txn", "txn_lines", "txn_messages"):
        assert len(re.findall(rf"FileScan parquet .*{table}\.parquet", plan)) == 1, table


def test_shares_follow_from_spend_by_category(spark):
    rows = [("2016-05-02", 1, "09-00-00", f"u{i % 3}", f"c{i % 5}", i - 4.5) for i in range(60)]
    history = history_of(spark, rows)
    spend = segments.category_spend(history)
    assert spend.count() == spend.select("name", "trans_type").distinct().count() == 15
    assert sorted(segments.category_shares(spend, 2).collect()) == sorted(segments.category_shares(history, 2).collect())
