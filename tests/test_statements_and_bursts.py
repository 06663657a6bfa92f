"""Late records, retention and purchase bursts, on small made-up tables."""

import datetime as dt
import json

from cardspend.operators import as_doubles
from cardspend.operators import enrich as E
from cardspend.operators.retention import holder_retention
from cardspend.operators.statements import statement_corrections
from cardspend.schema import TXN_LINES, WIRE
from tests.ledger import AS_OF, history_of


def rows(df):
    return sorted(tuple(r) for r in as_doubles(df).collect())


def line(folder, n, name, day, amount):
    record = {"date": day, "day_of_week": 1, "time": "08-00-00", "name": name, "trans_type": "c", "amount": amount}
    return (f"archive/card-transactions/{folder}/part-00-000.jsonl", n, json.dumps(record))


def test_statements_changed_by_late_records(spark):
    lines = spark.createDataFrame([
        line("2016/04/30/23", 1, "u1", "2016-04-30", 10.0),  # in time
        line("2016/05/01/00", 1, "u1", "2016-04-30", 0.01),  # late by the hour of issue
        line("2016/05/01/00", 2, "u2", "2016-04-30", 5.0), line("2016/05/01/00", 3, "u2", "2016-04-30", -5.0),  # no change
        line("2016/06/02/00", 1, "u3", "2016-05-31", 7.0),  # nothing had arrived
        line("2016/07/02/00", 1, "u1", "2016-06-01", 7.0),  # no statement yet
    ], TXN_LINES)
    card = spark.createDataFrame([("2016-04-01", 5, "08-00-00", "u1", "c", 100.0)], WIRE)
    records = E.card_txn_records(card).unionByName(E.line_records(lines))
    assert rows(statement_corrections(records, AS_OF)) == [
        ("u1", "2016-04", 110.0, 110.01, 1), ("u3", "2016-05", 0.0, 7.0, 1)]
    assert rows(statement_corrections(records.limit(0), AS_OF)) == []


def test_retention_has_every_month(spark):
    history = history_of(spark, [(day, 1, "08-00-00", name, "c", amount) for day, name, amount in [
        ("2015-12-31", "u1", 1.0), ("2016-02-01", "u1", -2.0), ("2015-12-01", "u2", 0.0), ("2016-03-01", "u3", 4.0), ("2016-04-02", "u3", 8.0)]])
    assert rows(holder_retention(history, dt.date(2016, 4, 15))) == [
        ("2015-12", 0, 2, 2, 1.0, 1.0), ("2015-12", 1, 2, 0, 0.0, 0.0), ("2015-12", 2, 2, 1, 0.5, -2.0), ("2015-12", 3, 2, 0, 0.0, 0.0),
        ("2016-03", 0, 1, 1, 1.0, 4.0)]
