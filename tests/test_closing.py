"""Stored history by month, closing a live day, and answers as of the moment of asking."""

import datetime as dt
import json

import pytest

from cardspend.operators.requests import spend_at_request
from cardspend.operators.summaries import daily_summary
from cardspend.schema import TXN_LINES, TXN_MESSAGES
from cardspend.sources import store
from tests.ledger import HISTORY_ROWS, history_of

DAY = dt.date(2016, 6, 15)


def record(date, name, amount, time="12-00-00", category="toy"):
    """A made-up purchase."""
    return {"date": date, "day_of_week": 3, "time": time, "name": name, "trans_type": category, "amount": amount}


def lines(spark, *arrivals):
    rows = [(f"archive/card-transactions/{day}/10/part-00-000.jsonl", i, json.dumps(r) if isinstance(r, dict) else r)
            for day, records in arrivals for i, r in enumerate(records, 1)]
    return spark.createDataFrame(rows, TXN_LINES)


def test_requests_see_what_had_arrived(spark):
    at = lambda h, m, s: dt.datetime(2016, 6, 15, h, m, s, tzinfo=dt.timezone.utc)
    live = spark.createDataFrame([("u1", DAY, at(9, 0, 10), 10.0), ("u1", DAY, at(9, 0, 30), 20.0), ("u1", DAY, at(9, 0, 30), 20.0),
                                  ("u1", DAY, at(11, 0, 0), 1000.0), ("u1", dt.date(2016, 6, 14), at(8, 0, 0), 5.0)],
                                 "name string, date date, timestamp timestamp, amount double") \
        .selectExpr("name", "date", "timestamp", "cast(amount as decimal(18,2)) amount")
    requests = spark.createDataFrame([(1, at(8, 0, 0), "u1"), (2, at(9, 0, 10), "u1"), (3, at(9, 0, 30), "u1"), (4, at(9, 0, 59), "u1"),
                                      (5, at(12, 0, 0), "u1"), (6, at(12, 0, 0), "u1"), (7, at(12, 0, 0), "U1"), (8, at(12, 0, 0), ""),
                                      (9, at(12, 0, 0), None)], "request_id long, requested_at timestamp, name_entered string")
    monthly = spark.createDataFrame([("u1", "2016-06", 955.0), ("u1", "2016-05", 7.0)], "name string, month string, total_transaction double") \
        .selectExpr("name", "month", "cast(total_transaction as decimal(28,2)) total_transaction")
    found = {r.request_id: (float(r.sum_today), float(r.sum_this_month), r.status)
             for r in spend_at_request(requests, live, monthly, DAY).collect()}
    assert found == {1: (0.0, 955.0, "well_under"), 2: (10.0, 965.0, "well_under"), 3: (50.0, 1005.0, "on_track"), 4: (50.0, 1005.0, "on_track"),
                     5: (1050.0, 2005.0, "over_budget"), 6: (1050.0, 2005.0, "over_budget"), 7: (0.0, 0.0, "well_under")}


def test_lookups_open_only_the_parts_of_their_holders(spark, tmp_folder):
    daily = daily_summary(history_of(spark, HISTORY_ROWS))
    store.publish(spark, tmp_folder, {"daily_summary": store.stage_summary(daily, "daily_summary", tmp_folder, 8)}, parts=8)
    names = spark.createDataFrame([("u1",), ("u1",), (None,)], "name string")
    found = store.lookup_stored(spark, "daily_summary", tmp_folder, names, dt.date(2016, 6, 8), DAY)
    assert sorted((r.name, r.date.day) for r in found.collect()) == [("u1", 8), ("u1", 14)]
    files = {f.rpartition("/")[0].partition("build=")[2].partition("/")[2] for f in found.inputFiles()}
    assert {f.partition("/")[0] for f in files} == {"month=2016-06"}
    assert "part" in found._jdf.queryExecution().executedPlan().toString().partition("PartitionFilters: [")[2].partition("]")[0]
