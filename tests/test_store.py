"""Summary store: reruns replace periods, refreshes equal a fresh build."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardspend.operators import summaries as A
from cardspend.plans import batch as B
from cardspend.plans.inputs import Summaries
from cardspend.schema import SUMMARY_TABLES
from cardspend.sources import store
from tests.ledger import HISTORY_ROWS, history_of

EXTRA = [("2016-06-10", 5, "09-00-00", "u4", "toy", 7.5), ("2016-06-09", 4, "11-00-00", "u1", "gift", 3.25)]


def stored(spark, root, table):
    return sorted(store.read_summary(spark, table, root).collect())


def test_rewrite_replaces_only_its_periods(spark, tmp_folder):
    history = history_of(spark, HISTORY_ROWS)
    store.write_summary(A.monthly_summary(history), "monthly_summary", tmp_folder)
    later = history.where(F.col("month") >= "2016-04")
    store.write_summary(A.monthly_summary(later), "monthly_summary", tmp_folder)
    assert stored(spark, tmp_folder, "monthly_summary") == sorted(A.monthly_summary(history).collect())


def test_build_is_idempotent_and_totals_agree(spark, tmp_folder):
    history = history_of(spark, HISTORY_ROWS + EXTRA)
    cutoff = dt.date(2016, 6, 15)
    first = sorted(B.build_summaries(spark, history, tmp_folder, cutoff).collect())
    again = sorted(B.build_summaries(spark, history, tmp_folder, cutoff).collect())
    assert first == again
    totals = {r["table_name"]: r["total_transaction"] for r in first}
    assert totals.pop("quarterly_category_percentile") is None
    assert set(totals.values()) == {float(history.agg(F.sum("amount")).first()[0])}
    assert store.read_cutoff(spark, tmp_folder) == cutoff


def test_refresh_equals_fresh_build(spark, tmp_path):
    history = history_of(spark, HISTORY_ROWS + EXTRA)
    start, cutoff = dt.date(2016, 6, 8), dt.date(2016, 6, 15)
    refreshed, fresh = str(tmp_path / "refreshed"), str(tmp_path / "fresh")
    B.build_summaries(spark, history, refreshed, start)
    B.daily_refresh(spark, lambda day: history, refreshed, start, cutoff)
    B.build_summaries(spark, history, fresh, cutoff)
    for table in SUMMARY_TABLES:
        assert stored(spark, refreshed, table) == stored(spark, fresh, table), table
    with pytest.raises(ValueError, match="stored cutoff"):
        B.daily_refresh(spark, lambda day: history, refreshed, start, cutoff)
    assert store.read_cutoff(spark, refreshed) == cutoff


def test_read_summaries_back(spark, tmp_folder):
    history = history_of(spark, HISTORY_ROWS)
    B.build_summaries(spark, history, tmp_folder, dt.date(2016, 6, 15))
    direct = Summaries.from_history(history, dt.date(2016, 6, 15))
    back = Summaries.read(spark, tmp_folder)
    assert sorted(back.monthly.collect()) == sorted(direct.monthly.collect())
    assert sorted(back.daily.collect()) == sorted(direct.daily.collect())


def test_lookup_many_holders(spark):
    history = history_of(spark, HISTORY_ROWS)
    names = spark.createDataFrame([("u1",), ("ghost",), (None,)], "name string")
    rows = store.lookup_summary(A.daily_summary(history), names, dt.date(2016, 6, 8), dt.date(2016, 6, 15)).collect()
    assert sorted((r["name"], r["date"]) for r in rows) == [("u1", dt.date(2016, 6, 8)), ("u1", dt.date(2016, 6, 14))]


def test_ordered_read(spark, tmp_folder):
    history = history_of(spark, HISTORY_ROWS)
    B.build_summaries(spark, history, tmp_folder, dt.date(2016, 6, 15))
    rows = store.read_summary(spark, "monthly_summary", tmp_folder, ordered=True).collect()
    assert [(r["name"], r["month"]) for r in rows] == [
        ("u1", "2016-06"), ("u1", "2016-05"), ("u1", "2016-03"), ("u2", "2016-06")]


def test_build_from_records_writes_quarantine(spark, tmp_folder):
    from cardspend.operators import enrich as E
    from cardspend.schema import WIRE
    # made-up rows: two valid, one with an impossible date
    rows = HISTORY_ROWS[:2] + [("2016-02-30", 2, "09-00-00", "u9", "toy", 1.0)]
    records = E.card_txn_records(spark.createDataFrame(rows, WIRE))
    manifest = {r["table_name"]: r for r in B.build_from_records(spark, records, tmp_folder,
                                                                 dt.date(2016, 6, 15)).collect()}
    assert manifest["daily_summary"]["total_transaction"] == 140.0
    q = spark.read.parquet(f"{tmp_folder}/quarantine").collect()
    assert [(r["source"], r["reason"]) for r in q] == [("card_txn", "bad date")]
    assert "2016-02-30" in q[0]["raw"]


def test_refresh_refuses_without_a_build(spark, tmp_folder):
    assert store.read_cutoff(spark, tmp_folder) is None
    history = history_of(spark, HISTORY_ROWS)
    with pytest.raises(ValueError, match="stored cutoff is None"):
        B.daily_refresh(spark, lambda day: history, tmp_folder, dt.date(2016, 6, 8), dt.date(2016, 6, 15))


def test_page_reads_prune_month_folders(spark, tmp_folder):
    from cardspend.plans import reports as R
    from cardspend.plans.inputs import page_months
    from tests.ledger import LIVE_ROWS, log_of
    assert page_months(dt.date(2016, 6, 15))["daily_summary"] == ["2016-06"]
    assert page_months(dt.date(2016, 6, 3))["day_of_week_summary"] == ["2016-04", "2016-05", "2016-06"]
    # made-up holder whose only purchase is long before the report day
    history = history_of(spark, HISTORY_ROWS + [("2015-01-05", 1, "09-00-00", "u5", "toy", 3.0)])
    as_of = dt.date(2016, 6, 15)
    B.build_summaries(spark, history, tmp_folder, as_of)
    pruned = Summaries.read(spark, tmp_folder, as_of)
    plan = pruned.daily._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "2016-06" in plan
    log = log_of(spark, LIVE_ROWS)
    full = sorted(R.holder_report_all(Summaries.read(spark, tmp_folder), log, as_of).collect())
    assert sorted(R.holder_report_all(pruned, log, as_of).collect()) == full
    assert "u5" in {r["name"] for r in full}


def test_a_summary_is_computed_once_when_stored(spark, tmp_folder):
    computed = spark.sparkContext.accumulator(0)

    def counted(row):
        computed.add(1)
        return row
    rows = [(f"u{i}", f"2016-{1 + i % 3:02}", i) for i in range(60)]
    monthly = spark.createDataFrame(spark.sparkContext.parallelize(rows, 4).map(counted), "name string, month string, total_transaction long") \
        .withColumn("maximum_transaction", F.col("total_transaction"))
    builds = store.stage_summary(monthly, "monthly_summary", tmp_folder)
    assert computed.value == len(rows)
    assert store.read_staged(spark, "monthly_summary", tmp_folder, builds).count() == 60


def test_a_refresh_stores_only_what_summaries_read(spark, tmp_folder, monkeypatch):
    stored = {}
    materialize = B.materialize
    monkeypatch.setattr(B, "materialize", lambda s, df, purpose: stored.setdefault(purpose, df.columns) and materialize(s, df, purpose))
    history = history_of(spark, [("2016-05-02", 1, "09-00-00", "ann", "toys", 5.0), ("2016-06-02", 4, "09-00-00", "ann", "toys", 7.0)])
    B.build_summaries(spark, history, tmp_folder, dt.date(2016, 6, 1))
    B.daily_refresh(spark, lambda day: history, tmp_folder, dt.date(2016, 6, 1), dt.date(2016, 6, 3))
    assert stored == {"history": A.INPUT_COLUMNS, "refresh-history": A.INPUT_COLUMNS}
    assert store.read_summary(spark, "daily_summary", tmp_folder).count() == 2
