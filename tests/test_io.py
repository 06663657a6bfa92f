"""Exports, publishing, SQL views and the generic helpers round-trip."""

import datetime as dt

from pyspark.sql import functions as F

from cardspend.functions import from_timestamps
from cardspend.operators import as_doubles
from cardspend.operators import series as SR
from cardspend.plans.inputs import Summaries
from cardspend.plans.views import register_views
from cardspend.schema import WIRE_FIELDS
from cardspend.sources import export
from cardspend.sources.history import read_transactions
from cardspend.sources.messages import parse_messages
from tests.ledger import AS_OF, HISTORY_ROWS, history_of

# made-up holders with quotes and accents, and a negative half-cent amount
ODD = HISTORY_ROWS + [("2016-06-02", 4, "23-59-59", "O'Brien \"x\" Ñ", "gift/card", -1.005),
                      ("2016-06-02", 4, "23-59-59", "O'Brien \"x\" Ñ", "gift/card", -1.005)]


def wire_rows(history):
    cols = [F.date_format("date", "yyyy-MM-dd").alias("date"), "day_of_week", "time", "name", "trans_type",
            F.col("amount").cast("double").alias("amount")]
    return sorted(tuple(r) for r in history.select(*cols).collect())


def test_export_round_trip(spark, tmp_folder):
    history = history_of(spark, ODD)
    export.export_transactions(history, f"{tmp_folder}/export")
    back = read_transactions(spark, f"{tmp_folder}/export")
    assert back.where(~F.col("is_valid")).count() == 0
    assert sorted(tuple(r) for r in back.select(*WIRE_FIELDS).collect()) == wire_rows(history)


def test_publish_then_parse(spark, tmp_folder):
    history = history_of(spark, ODD)
    topic = export.FileTopic(tmp_folder)
    export.publish_transactions(history, dt.date(2016, 6, 2), topic)
    msgs = topic.read(spark)
    assert msgs.where(F.col("key").isNotNull()).count() == 0
    parsed = parse_messages(msgs)
    assert parsed.where(~F.col("is_valid")).count() == 0
    day = history.where(F.col("date") == F.lit(dt.date(2016, 6, 2)))
    assert sorted(tuple(r) for r in parsed.select(*WIRE_FIELDS).collect()) == wire_rows(day)


def test_sql_views(spark):
    history = history_of(spark, HISTORY_ROWS)
    names = register_views(history, Summaries.from_history(history, AS_OF))
    assert "monthly_summary" in names and "history" in names
    row = spark.sql("SELECT CAST(total_transaction AS DOUBLE) t FROM monthly_summary "
                    "WHERE name = :name AND month = :month", args={"name": "u1", "month": "2016-06"}).first()
    assert row["t"] == 955.0


def test_lookback(spark):
    daily = as_doubles(Summaries.from_history(history_of(spark, HISTORY_ROWS), AS_OF).daily)
    days = SR.lookback(daily, AS_OF, 7).select("date").distinct().collect()
    assert sorted(r[0] for r in days) == [dt.date(2016, 6, 8), dt.date(2016, 6, 12), dt.date(2016, 6, 14)]
    monthly = Summaries.from_history(history_of(spark, HISTORY_ROWS), AS_OF).monthly
    assert sorted(r[0] for r in SR.lookback(monthly, AS_OF, 3, "months").select("month").collect()) == ["2016-03", "2016-05"]


def test_from_timestamps(spark):
    ts = dt.datetime(2016, 6, 19, 8, 5, 9, tzinfo=dt.timezone.utc)
    row = from_timestamps(spark.createDataFrame([(ts,)], "ts timestamp")).first()
    assert (row["date"], row["time"], row["day_of_week"]) == (dt.date(2016, 6, 19), "08-05-09", 7)


def test_repeated_publishes_keep_message_keys_unique(spark, tmp_folder):
    history = history_of(spark, ODD).repartition(3)
    topic = export.FileTopic(tmp_folder)
    for _ in range(2):
        export.publish_transactions(history, dt.date(2016, 6, 2), topic)
        export.publish_transactions(history, dt.date(2016, 6, 14), topic)
    msgs = topic.read(spark)
    assert msgs.count() == 8 == msgs.select("partition", "offset").distinct().count()
