"""Small hand-built ledgers for the tests. All names, categories and amounts
are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cardspend.operators import enrich as E
from cardspend.operators import live as L
from cardspend.schema import WIRE

AS_OF = dt.date(2016, 6, 15)

# date, day_of_week, time, name, trans_type, amount: history before AS_OF
HISTORY_ROWS = [
    ("2016-03-31", 4, "09-00-00", "u1", "grocery", 100.00),
    ("2016-05-11", 3, "09-00-00", "u1", "grocery", 40.00),
    ("2016-06-01", 3, "09-00-00", "u1", "grocery", 10.00),
    ("2016-06-08", 3, "09-00-00", "u1", "grocery", 20.00),
    ("2016-06-08", 3, "10-00-00", "u1", "electronics", 900.00),
    ("2016-06-12", 7, "09-00-00", "u2", "appliance", 1650.00),
    ("2016-06-14", 2, "09-00-00", "u1", "toy", 25.00),
    ("2016-06-14", 2, "09-00-00", "u2", "grocery", 50.00),
]

# live purchases of AS_OF
LIVE_ROWS = [
    ("2016-06-15", 3, "12-00-00", "u1", "grocery", 15.00),
    ("2016-06-15", 3, "12-00-05", "u1", "gift", 12.00),
    ("2016-06-15", 3, "12-30-00", "u1", "gift", 18.00),
    ("2016-06-15", 3, "13-00-00", "u3", "computer", 2000.00),
]


def history_of(spark, rows):
    return E.enrich(E.card_txn_records(spark.createDataFrame(rows, WIRE)), "drop")


def log_of(spark, rows):
    df = spark.createDataFrame(rows, WIRE)
    parsed = df.withColumn("is_valid", F.lit(True))
    return L.coalesce_same_second(L.live_rows(parsed))


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}
